-- Records whose copy counts differ between the lake before 2025 and the whole lake.
SELECT ope_id, school_name, state_code, zip_code, school_type, subsidized_recipients, subsidized_loans_originated_count, subsidized_loans_originated_amount, subsidized_disbursements_count, subsidized_disbursements_amount, unsubsidized_recipients, unsubsidized_loans_originated_count, unsubsidized_loans_originated_amount, unsubsidized_disbursements_count, unsubsidized_disbursements_amount, parent_plus_recipients, parent_plus_loans_originated_count, parent_plus_loans_originated_amount, parent_plus_disbursements_count, parent_plus_disbursements_amount, grad_plus_recipients, grad_plus_loans_originated_count, grad_plus_loans_originated_amount, grad_plus_disbursements_count, grad_plus_disbursements_amount, processed_timestamp, source_files_count, count(*) FILTER (WHERE ingestion_timestamp < TIMESTAMP '2025-01-01 00:00:00') AS v1_copies, count(*) AS v2_copies
FROM loan_records GROUP BY ALL
HAVING count(*) FILTER (WHERE ingestion_timestamp < TIMESTAMP '2025-01-01 00:00:00') <> count(*)
