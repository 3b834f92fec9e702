-- All five measures per state and program.
WITH s AS (SELECT nullif(upper(regexp_replace(state_code, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS st, * FROM loan_records)
SELECT st AS state_code, 'subsidized' AS program, CAST(sum(subsidized_recipients) AS BIGINT) AS recipients, CAST(sum(subsidized_loans_originated_count) AS BIGINT) AS loans_originated_count, CAST(sum(subsidized_loans_originated_amount) AS BIGINT) AS loans_originated_amount, CAST(sum(subsidized_disbursements_count) AS BIGINT) AS disbursements_count, CAST(sum(subsidized_disbursements_amount) AS BIGINT) AS disbursements_amount FROM s WHERE st IS NOT NULL GROUP BY st
UNION ALL
SELECT st AS state_code, 'unsubsidized' AS program, CAST(sum(unsubsidized_recipients) AS BIGINT) AS recipients, CAST(sum(unsubsidized_loans_originated_count) AS BIGINT) AS loans_originated_count, CAST(sum(unsubsidized_loans_originated_amount) AS BIGINT) AS loans_originated_amount, CAST(sum(unsubsidized_disbursements_count) AS BIGINT) AS disbursements_count, CAST(sum(unsubsidized_disbursements_amount) AS BIGINT) AS disbursements_amount FROM s WHERE st IS NOT NULL GROUP BY st
UNION ALL
SELECT st AS state_code, 'parent_plus' AS program, CAST(sum(parent_plus_recipients) AS BIGINT) AS recipients, CAST(sum(parent_plus_loans_originated_count) AS BIGINT) AS loans_originated_count, CAST(sum(parent_plus_loans_originated_amount) AS BIGINT) AS loans_originated_amount, CAST(sum(parent_plus_disbursements_count) AS BIGINT) AS disbursements_count, CAST(sum(parent_plus_disbursements_amount) AS BIGINT) AS disbursements_amount FROM s WHERE st IS NOT NULL GROUP BY st
UNION ALL
SELECT st AS state_code, 'grad_plus' AS program, CAST(sum(grad_plus_recipients) AS BIGINT) AS recipients, CAST(sum(grad_plus_loans_originated_count) AS BIGINT) AS loans_originated_count, CAST(sum(grad_plus_loans_originated_amount) AS BIGINT) AS loans_originated_amount, CAST(sum(grad_plus_disbursements_count) AS BIGINT) AS disbursements_count, CAST(sum(grad_plus_disbursements_amount) AS BIGINT) AS disbursements_amount FROM s WHERE st IS NOT NULL GROUP BY st
