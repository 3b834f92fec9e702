-- Per lake column: rows, NULLs, blanks, zeros, negatives and distinct values.
SELECT 'ope_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ope_id IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace(ope_id, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blanks, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS BIGINT) AS negatives, count(DISTINCT ope_id) AS distinct_values FROM loan_records
UNION ALL
SELECT 'school_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE school_name IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace(school_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blanks, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS BIGINT) AS negatives, count(DISTINCT school_name) AS distinct_values FROM loan_records
UNION ALL
SELECT 'state_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE state_code IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace(state_code, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blanks, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS BIGINT) AS negatives, count(DISTINCT state_code) AS distinct_values FROM loan_records
UNION ALL
SELECT 'zip_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE zip_code IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace(zip_code, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blanks, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS BIGINT) AS negatives, count(DISTINCT zip_code) AS distinct_values FROM loan_records
UNION ALL
SELECT 'school_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE school_type IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace(school_type, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS blanks, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS BIGINT) AS negatives, count(DISTINCT school_type) AS distinct_values FROM loan_records
UNION ALL
SELECT 'subsidized_recipients' AS column_name, count(*) AS rows, count(*) FILTER (WHERE subsidized_recipients IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE subsidized_recipients = 0) AS zeros, count(*) FILTER (WHERE subsidized_recipients < 0) AS negatives, count(DISTINCT subsidized_recipients) AS distinct_values FROM loan_records
UNION ALL
SELECT 'subsidized_loans_originated_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE subsidized_loans_originated_count IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE subsidized_loans_originated_count = 0) AS zeros, count(*) FILTER (WHERE subsidized_loans_originated_count < 0) AS negatives, count(DISTINCT subsidized_loans_originated_count) AS distinct_values FROM loan_records
UNION ALL
SELECT 'subsidized_loans_originated_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE subsidized_loans_originated_amount IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE subsidized_loans_originated_amount = 0) AS zeros, count(*) FILTER (WHERE subsidized_loans_originated_amount < 0) AS negatives, count(DISTINCT subsidized_loans_originated_amount) AS distinct_values FROM loan_records
UNION ALL
SELECT 'subsidized_disbursements_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE subsidized_disbursements_count IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE subsidized_disbursements_count = 0) AS zeros, count(*) FILTER (WHERE subsidized_disbursements_count < 0) AS negatives, count(DISTINCT subsidized_disbursements_count) AS distinct_values FROM loan_records
UNION ALL
SELECT 'subsidized_disbursements_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE subsidized_disbursements_amount IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE subsidized_disbursements_amount = 0) AS zeros, count(*) FILTER (WHERE subsidized_disbursements_amount < 0) AS negatives, count(DISTINCT subsidized_disbursements_amount) AS distinct_values FROM loan_records
UNION ALL
SELECT 'unsubsidized_recipients' AS column_name, count(*) AS rows, count(*) FILTER (WHERE unsubsidized_recipients IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE unsubsidized_recipients = 0) AS zeros, count(*) FILTER (WHERE unsubsidized_recipients < 0) AS negatives, count(DISTINCT unsubsidized_recipients) AS distinct_values FROM loan_records
UNION ALL
SELECT 'unsubsidized_loans_originated_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE unsubsidized_loans_originated_count IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE unsubsidized_loans_originated_count = 0) AS zeros, count(*) FILTER (WHERE unsubsidized_loans_originated_count < 0) AS negatives, count(DISTINCT unsubsidized_loans_originated_count) AS distinct_values FROM loan_records
UNION ALL
SELECT 'unsubsidized_loans_originated_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE unsubsidized_loans_originated_amount IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE unsubsidized_loans_originated_amount = 0) AS zeros, count(*) FILTER (WHERE unsubsidized_loans_originated_amount < 0) AS negatives, count(DISTINCT unsubsidized_loans_originated_amount) AS distinct_values FROM loan_records
UNION ALL
SELECT 'unsubsidized_disbursements_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE unsubsidized_disbursements_count IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE unsubsidized_disbursements_count = 0) AS zeros, count(*) FILTER (WHERE unsubsidized_disbursements_count < 0) AS negatives, count(DISTINCT unsubsidized_disbursements_count) AS distinct_values FROM loan_records
UNION ALL
SELECT 'unsubsidized_disbursements_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE unsubsidized_disbursements_amount IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE unsubsidized_disbursements_amount = 0) AS zeros, count(*) FILTER (WHERE unsubsidized_disbursements_amount < 0) AS negatives, count(DISTINCT unsubsidized_disbursements_amount) AS distinct_values FROM loan_records
UNION ALL
SELECT 'parent_plus_recipients' AS column_name, count(*) AS rows, count(*) FILTER (WHERE parent_plus_recipients IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE parent_plus_recipients = 0) AS zeros, count(*) FILTER (WHERE parent_plus_recipients < 0) AS negatives, count(DISTINCT parent_plus_recipients) AS distinct_values FROM loan_records
UNION ALL
SELECT 'parent_plus_loans_originated_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE parent_plus_loans_originated_count IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE parent_plus_loans_originated_count = 0) AS zeros, count(*) FILTER (WHERE parent_plus_loans_originated_count < 0) AS negatives, count(DISTINCT parent_plus_loans_originated_count) AS distinct_values FROM loan_records
UNION ALL
SELECT 'parent_plus_loans_originated_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE parent_plus_loans_originated_amount IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE parent_plus_loans_originated_amount = 0) AS zeros, count(*) FILTER (WHERE parent_plus_loans_originated_amount < 0) AS negatives, count(DISTINCT parent_plus_loans_originated_amount) AS distinct_values FROM loan_records
UNION ALL
SELECT 'parent_plus_disbursements_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE parent_plus_disbursements_count IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE parent_plus_disbursements_count = 0) AS zeros, count(*) FILTER (WHERE parent_plus_disbursements_count < 0) AS negatives, count(DISTINCT parent_plus_disbursements_count) AS distinct_values FROM loan_records
UNION ALL
SELECT 'parent_plus_disbursements_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE parent_plus_disbursements_amount IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE parent_plus_disbursements_amount = 0) AS zeros, count(*) FILTER (WHERE parent_plus_disbursements_amount < 0) AS negatives, count(DISTINCT parent_plus_disbursements_amount) AS distinct_values FROM loan_records
UNION ALL
SELECT 'grad_plus_recipients' AS column_name, count(*) AS rows, count(*) FILTER (WHERE grad_plus_recipients IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE grad_plus_recipients = 0) AS zeros, count(*) FILTER (WHERE grad_plus_recipients < 0) AS negatives, count(DISTINCT grad_plus_recipients) AS distinct_values FROM loan_records
UNION ALL
SELECT 'grad_plus_loans_originated_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE grad_plus_loans_originated_count IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE grad_plus_loans_originated_count = 0) AS zeros, count(*) FILTER (WHERE grad_plus_loans_originated_count < 0) AS negatives, count(DISTINCT grad_plus_loans_originated_count) AS distinct_values FROM loan_records
UNION ALL
SELECT 'grad_plus_loans_originated_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE grad_plus_loans_originated_amount IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE grad_plus_loans_originated_amount = 0) AS zeros, count(*) FILTER (WHERE grad_plus_loans_originated_amount < 0) AS negatives, count(DISTINCT grad_plus_loans_originated_amount) AS distinct_values FROM loan_records
UNION ALL
SELECT 'grad_plus_disbursements_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE grad_plus_disbursements_count IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE grad_plus_disbursements_count = 0) AS zeros, count(*) FILTER (WHERE grad_plus_disbursements_count < 0) AS negatives, count(DISTINCT grad_plus_disbursements_count) AS distinct_values FROM loan_records
UNION ALL
SELECT 'grad_plus_disbursements_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE grad_plus_disbursements_amount IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE grad_plus_disbursements_amount = 0) AS zeros, count(*) FILTER (WHERE grad_plus_disbursements_amount < 0) AS negatives, count(DISTINCT grad_plus_disbursements_amount) AS distinct_values FROM loan_records
UNION ALL
SELECT 'processed_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE processed_timestamp IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS BIGINT) AS negatives, count(DISTINCT processed_timestamp) AS distinct_values FROM loan_records
UNION ALL
SELECT 'source_files_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE source_files_count IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(*) FILTER (WHERE source_files_count = 0) AS zeros, count(*) FILTER (WHERE source_files_count < 0) AS negatives, count(DISTINCT source_files_count) AS distinct_values FROM loan_records
UNION ALL
SELECT 'ingestion_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ingestion_timestamp IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS BIGINT) AS negatives, count(DISTINCT ingestion_timestamp) AS distinct_values FROM loan_records
