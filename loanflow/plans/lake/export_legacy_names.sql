-- Every record under the first column names; the school id is a number if its text is a whole one.
SELECT CASE WHEN TRY_CAST(ope_id AS DECIMAL(38, 6)) = floor(TRY_CAST(ope_id AS DECIMAL(38, 6)))
            THEN TRY_CAST(TRY_CAST(ope_id AS DECIMAL(38, 6)) AS BIGINT) END AS nan_ope_id,
       school_name AS nan_school, state_code AS nan_state, zip_code AS nan_zip_code, school_type AS nan_school_type, subsidized_recipients, subsidized_loans_originated_count, subsidized_loans_originated_amount, subsidized_disbursements_count, subsidized_disbursements_amount, unsubsidized_recipients, unsubsidized_loans_originated_count, unsubsidized_loans_originated_amount, unsubsidized_disbursements_count, unsubsidized_disbursements_amount, parent_plus_recipients, parent_plus_loans_originated_count, parent_plus_loans_originated_amount, parent_plus_disbursements_count, parent_plus_disbursements_amount, grad_plus_recipients, grad_plus_loans_originated_count, grad_plus_loans_originated_amount, grad_plus_disbursements_count, grad_plus_disbursements_amount, processed_timestamp, source_files_count
FROM loan_records
