-- One row per school: the latest processed, then latest ingested, then greatest record.
WITH s AS (SELECT CASE WHEN regexp_full_match(ope_id, '[0-9]+') THEN CASE WHEN length(ope_id) >= 8 THEN ope_id ELSE lpad(ope_id, 8, '0') END ELSE ope_id END AS school, * FROM loan_records),
r AS (SELECT *, row_number() OVER (PARTITION BY school ORDER BY processed_timestamp DESC NULLS LAST,
                                   ingestion_timestamp DESC NULLS LAST, CAST(ope_id AS VARCHAR) DESC NULLS LAST, CAST(school_name AS VARCHAR) DESC NULLS LAST, CAST(state_code AS VARCHAR) DESC NULLS LAST, CAST(zip_code AS VARCHAR) DESC NULLS LAST, CAST(school_type AS VARCHAR) DESC NULLS LAST, CAST(subsidized_recipients AS VARCHAR) DESC NULLS LAST, CAST(subsidized_loans_originated_count AS VARCHAR) DESC NULLS LAST, CAST(subsidized_loans_originated_amount AS VARCHAR) DESC NULLS LAST, CAST(subsidized_disbursements_count AS VARCHAR) DESC NULLS LAST, CAST(subsidized_disbursements_amount AS VARCHAR) DESC NULLS LAST, CAST(unsubsidized_recipients AS VARCHAR) DESC NULLS LAST, CAST(unsubsidized_loans_originated_count AS VARCHAR) DESC NULLS LAST, CAST(unsubsidized_loans_originated_amount AS VARCHAR) DESC NULLS LAST, CAST(unsubsidized_disbursements_count AS VARCHAR) DESC NULLS LAST, CAST(unsubsidized_disbursements_amount AS VARCHAR) DESC NULLS LAST, CAST(parent_plus_recipients AS VARCHAR) DESC NULLS LAST, CAST(parent_plus_loans_originated_count AS VARCHAR) DESC NULLS LAST, CAST(parent_plus_loans_originated_amount AS VARCHAR) DESC NULLS LAST, CAST(parent_plus_disbursements_count AS VARCHAR) DESC NULLS LAST, CAST(parent_plus_disbursements_amount AS VARCHAR) DESC NULLS LAST, CAST(grad_plus_recipients AS VARCHAR) DESC NULLS LAST, CAST(grad_plus_loans_originated_count AS VARCHAR) DESC NULLS LAST, CAST(grad_plus_loans_originated_amount AS VARCHAR) DESC NULLS LAST, CAST(grad_plus_disbursements_count AS VARCHAR) DESC NULLS LAST, CAST(grad_plus_disbursements_amount AS VARCHAR) DESC NULLS LAST, CAST(processed_timestamp AS VARCHAR) DESC NULLS LAST, CAST(source_files_count AS VARCHAR) DESC NULLS LAST) AS rk FROM s WHERE school IS NOT NULL)
SELECT school AS ope_id, school_name, state_code, zip_code, school_type, subsidized_recipients, subsidized_loans_originated_count, subsidized_loans_originated_amount, subsidized_disbursements_count, subsidized_disbursements_amount, unsubsidized_recipients, unsubsidized_loans_originated_count, unsubsidized_loans_originated_amount, unsubsidized_disbursements_count, unsubsidized_disbursements_amount, parent_plus_recipients, parent_plus_loans_originated_count, parent_plus_loans_originated_amount, parent_plus_disbursements_count, parent_plus_disbursements_amount, grad_plus_recipients, grad_plus_loans_originated_count, grad_plus_loans_originated_amount, grad_plus_disbursements_count, grad_plus_disbursements_amount, processed_timestamp, source_files_count, ingestion_timestamp FROM r WHERE rk = 1
