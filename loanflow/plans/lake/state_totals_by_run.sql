-- The state totals per cleaning run.
SELECT processed_timestamp, state_code,
       CAST(sum(subsidized_loans_originated_amount) AS BIGINT) AS total_subsidized,
       CAST(sum(unsubsidized_loans_originated_amount) AS BIGINT) AS total_unsubsidized,
       CAST(sum(parent_plus_loans_originated_amount) AS BIGINT) AS total_parent_plus,
       CAST(sum(subsidized_loans_originated_amount) AS BIGINT) + CAST(sum(unsubsidized_loans_originated_amount) AS BIGINT)
         + CAST(sum(parent_plus_loans_originated_amount) AS BIGINT) AS total
FROM loan_records
WHERE state_code IS NOT NULL AND state_code <> '' AND processed_timestamp IS NOT NULL
GROUP BY processed_timestamp, state_code
