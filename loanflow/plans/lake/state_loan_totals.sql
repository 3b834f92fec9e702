-- Originated dollars of three programs per stored state value, ranked by their total.
WITH sums AS (
  SELECT state_code,
         CAST(sum(subsidized_loans_originated_amount) AS BIGINT) AS total_subsidized,
         CAST(sum(unsubsidized_loans_originated_amount) AS BIGINT) AS total_unsubsidized,
         CAST(sum(parent_plus_loans_originated_amount) AS BIGINT) AS total_parent_plus
  FROM loan_records
  WHERE state_code IS NOT NULL AND state_code <> ''
  GROUP BY state_code
)
SELECT state_code, total_subsidized, total_unsubsidized, total_parent_plus,
       total_subsidized + total_unsubsidized + total_parent_plus AS total,
       CAST(row_number() OVER (ORDER BY total_subsidized + total_unsubsidized + total_parent_plus DESC NULLS LAST,
                                        state_code ASC) AS INTEGER) AS rank
FROM sums
