-- The ten states with the largest sum of three programs' originated dollars; sums with a missing part come last.
WITH sums AS (
  SELECT state_code,
         CAST(sum(subsidized_loans_originated_amount) AS BIGINT) AS total_subsidized,
         CAST(sum(unsubsidized_loans_originated_amount) AS BIGINT) AS total_unsubsidized,
         CAST(sum(parent_plus_loans_originated_amount) AS BIGINT) AS total_parent_plus
  FROM loan_records WHERE state_code <> '' GROUP BY state_code
)
SELECT CAST(row_number() OVER (ORDER BY total_subsidized + total_unsubsidized + total_parent_plus DESC NULLS LAST,
                               state_code) AS INTEGER) AS position, sums.*
FROM sums QUALIFY position <= 10
