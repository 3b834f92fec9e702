-- The state totals of all records, beside those of the records ingested before 2025.
WITH old AS (
  SELECT state_code,
         CAST(sum(subsidized_loans_originated_amount) AS BIGINT) AS total_subsidized,
         CAST(sum(unsubsidized_loans_originated_amount) AS BIGINT) AS total_unsubsidized,
         CAST(sum(parent_plus_loans_originated_amount) AS BIGINT) AS total_parent_plus
  FROM loan_records WHERE state_code <> '' AND ingestion_timestamp < TIMESTAMP '2025-01-01' GROUP BY state_code
), new AS (
  SELECT state_code,
         CAST(sum(subsidized_loans_originated_amount) AS BIGINT) AS total_subsidized,
         CAST(sum(unsubsidized_loans_originated_amount) AS BIGINT) AS total_unsubsidized,
         CAST(sum(parent_plus_loans_originated_amount) AS BIGINT) AS total_parent_plus
  FROM loan_records WHERE state_code <> '' GROUP BY state_code
)
SELECT new.*, new.total_subsidized + new.total_unsubsidized + new.total_parent_plus AS total,
       old.total_subsidized + old.total_unsubsidized + old.total_parent_plus AS previous_total,
       total - previous_total AS change,
       CASE WHEN old.state_code IS NULL THEN 'new'
            WHEN old.total_subsidized IS DISTINCT FROM new.total_subsidized
              OR old.total_unsubsidized IS DISTINCT FROM new.total_unsubsidized
              OR old.total_parent_plus IS DISTINCT FROM new.total_parent_plus THEN 'changed'
            ELSE 'unchanged' END AS status
FROM new LEFT JOIN old ON old.state_code = new.state_code
