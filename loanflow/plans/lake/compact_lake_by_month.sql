-- Rows, times and originated dollars of each calendar month of ingestion.
SELECT strftime(ingestion_timestamp, '%Y-%m') AS ingestion_month, count(*) AS row_count,
       min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested,
       CAST(sum(coalesce(subsidized_loans_originated_amount, 0) + coalesce(unsubsidized_loans_originated_amount, 0) + coalesce(parent_plus_loans_originated_amount, 0) + coalesce(grad_plus_loans_originated_amount, 0)) AS BIGINT) AS originated_amount
FROM loan_records GROUP BY 1
