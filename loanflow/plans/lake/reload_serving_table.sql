-- The serving table: every lake row's 27 record fields.
SELECT ope_id, school_name, state_code, zip_code, school_type, subsidized_recipients, subsidized_loans_originated_count, subsidized_loans_originated_amount, subsidized_disbursements_count, subsidized_disbursements_amount, unsubsidized_recipients, unsubsidized_loans_originated_count, unsubsidized_loans_originated_amount, unsubsidized_disbursements_count, unsubsidized_disbursements_amount, parent_plus_recipients, parent_plus_loans_originated_count, parent_plus_loans_originated_amount, parent_plus_disbursements_count, parent_plus_disbursements_amount, grad_plus_recipients, grad_plus_loans_originated_count, grad_plus_loans_originated_amount, grad_plus_disbursements_count, grad_plus_disbursements_amount, processed_timestamp, source_files_count FROM loan_records
