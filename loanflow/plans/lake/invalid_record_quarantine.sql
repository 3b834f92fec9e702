-- One row per lake row and basic rule it breaks.
SELECT 'bad_ope_id' AS rule, ope_id, school_name, state_code, zip_code, school_type, subsidized_recipients, subsidized_loans_originated_count, subsidized_loans_originated_amount, subsidized_disbursements_count, subsidized_disbursements_amount, unsubsidized_recipients, unsubsidized_loans_originated_count, unsubsidized_loans_originated_amount, unsubsidized_disbursements_count, unsubsidized_disbursements_amount, parent_plus_recipients, parent_plus_loans_originated_count, parent_plus_loans_originated_amount, parent_plus_disbursements_count, parent_plus_disbursements_amount, grad_plus_recipients, grad_plus_loans_originated_count, grad_plus_loans_originated_amount, grad_plus_disbursements_count, grad_plus_disbursements_amount, processed_timestamp, source_files_count, ingestion_timestamp FROM loan_records WHERE ope_id IS NULL OR NOT regexp_full_match(ope_id, '[0-9]{8}')
UNION ALL
SELECT 'bad_state' AS rule, ope_id, school_name, state_code, zip_code, school_type, subsidized_recipients, subsidized_loans_originated_count, subsidized_loans_originated_amount, subsidized_disbursements_count, subsidized_disbursements_amount, unsubsidized_recipients, unsubsidized_loans_originated_count, unsubsidized_loans_originated_amount, unsubsidized_disbursements_count, unsubsidized_disbursements_amount, parent_plus_recipients, parent_plus_loans_originated_count, parent_plus_loans_originated_amount, parent_plus_disbursements_count, parent_plus_disbursements_amount, grad_plus_recipients, grad_plus_loans_originated_count, grad_plus_loans_originated_amount, grad_plus_disbursements_count, grad_plus_disbursements_amount, processed_timestamp, source_files_count, ingestion_timestamp FROM loan_records WHERE state_code IS NULL OR NOT regexp_full_match(state_code, '[A-Z]{2}')
UNION ALL
SELECT 'negative_measure' AS rule, ope_id, school_name, state_code, zip_code, school_type, subsidized_recipients, subsidized_loans_originated_count, subsidized_loans_originated_amount, subsidized_disbursements_count, subsidized_disbursements_amount, unsubsidized_recipients, unsubsidized_loans_originated_count, unsubsidized_loans_originated_amount, unsubsidized_disbursements_count, unsubsidized_disbursements_amount, parent_plus_recipients, parent_plus_loans_originated_count, parent_plus_loans_originated_amount, parent_plus_disbursements_count, parent_plus_disbursements_amount, grad_plus_recipients, grad_plus_loans_originated_count, grad_plus_loans_originated_amount, grad_plus_disbursements_count, grad_plus_disbursements_amount, processed_timestamp, source_files_count, ingestion_timestamp FROM loan_records WHERE coalesce(subsidized_recipients < 0, false) OR coalesce(subsidized_loans_originated_count < 0, false) OR coalesce(subsidized_loans_originated_amount < 0, false) OR coalesce(subsidized_disbursements_count < 0, false) OR coalesce(subsidized_disbursements_amount < 0, false) OR coalesce(unsubsidized_recipients < 0, false) OR coalesce(unsubsidized_loans_originated_count < 0, false) OR coalesce(unsubsidized_loans_originated_amount < 0, false) OR coalesce(unsubsidized_disbursements_count < 0, false) OR coalesce(unsubsidized_disbursements_amount < 0, false) OR coalesce(parent_plus_recipients < 0, false) OR coalesce(parent_plus_loans_originated_count < 0, false) OR coalesce(parent_plus_loans_originated_amount < 0, false) OR coalesce(parent_plus_disbursements_count < 0, false) OR coalesce(parent_plus_disbursements_amount < 0, false) OR coalesce(grad_plus_recipients < 0, false) OR coalesce(grad_plus_loans_originated_count < 0, false) OR coalesce(grad_plus_loans_originated_amount < 0, false) OR coalesce(grad_plus_disbursements_count < 0, false) OR coalesce(grad_plus_disbursements_amount < 0, false)
UNION ALL
SELECT 'footer_row' AS rule, ope_id, school_name, state_code, zip_code, school_type, subsidized_recipients, subsidized_loans_originated_count, subsidized_loans_originated_amount, subsidized_disbursements_count, subsidized_disbursements_amount, unsubsidized_recipients, unsubsidized_loans_originated_count, unsubsidized_loans_originated_amount, unsubsidized_disbursements_count, unsubsidized_disbursements_amount, parent_plus_recipients, parent_plus_loans_originated_count, parent_plus_loans_originated_amount, parent_plus_disbursements_count, parent_plus_disbursements_amount, grad_plus_recipients, grad_plus_loans_originated_count, grad_plus_loans_originated_amount, grad_plus_disbursements_count, grad_plus_disbursements_amount, processed_timestamp, source_files_count, ingestion_timestamp FROM loan_records WHERE coalesce(upper(regexp_replace(school_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'TOTALS', false)
UNION ALL
SELECT 'all_measures_missing' AS rule, ope_id, school_name, state_code, zip_code, school_type, subsidized_recipients, subsidized_loans_originated_count, subsidized_loans_originated_amount, subsidized_disbursements_count, subsidized_disbursements_amount, unsubsidized_recipients, unsubsidized_loans_originated_count, unsubsidized_loans_originated_amount, unsubsidized_disbursements_count, unsubsidized_disbursements_amount, parent_plus_recipients, parent_plus_loans_originated_count, parent_plus_loans_originated_amount, parent_plus_disbursements_count, parent_plus_disbursements_amount, grad_plus_recipients, grad_plus_loans_originated_count, grad_plus_loans_originated_amount, grad_plus_disbursements_count, grad_plus_disbursements_amount, processed_timestamp, source_files_count, ingestion_timestamp FROM loan_records WHERE subsidized_recipients IS NULL AND subsidized_loans_originated_count IS NULL AND subsidized_loans_originated_amount IS NULL AND subsidized_disbursements_count IS NULL AND subsidized_disbursements_amount IS NULL AND unsubsidized_recipients IS NULL AND unsubsidized_loans_originated_count IS NULL AND unsubsidized_loans_originated_amount IS NULL AND unsubsidized_disbursements_count IS NULL AND unsubsidized_disbursements_amount IS NULL AND parent_plus_recipients IS NULL AND parent_plus_loans_originated_count IS NULL AND parent_plus_loans_originated_amount IS NULL AND parent_plus_disbursements_count IS NULL AND parent_plus_disbursements_amount IS NULL AND grad_plus_recipients IS NULL AND grad_plus_loans_originated_count IS NULL AND grad_plus_loans_originated_amount IS NULL AND grad_plus_disbursements_count IS NULL AND grad_plus_disbursements_amount IS NULL
