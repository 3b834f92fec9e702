-- Average dollars per originated loan by state and program.
WITH s AS (SELECT nullif(upper(regexp_replace(state_code, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS st, * FROM loan_records)
SELECT st AS state_code, 'subsidized' AS program, CAST(sum(subsidized_loans_originated_amount) AS BIGINT) AS amount, CAST(sum(subsidized_loans_originated_count) AS BIGINT) AS loans, CASE WHEN sum(subsidized_loans_originated_count) <> 0 THEN sum(subsidized_loans_originated_amount) / sum(subsidized_loans_originated_count) END AS average FROM s WHERE st IS NOT NULL AND subsidized_loans_originated_amount IS NOT NULL AND subsidized_loans_originated_count IS NOT NULL GROUP BY st
UNION ALL
SELECT st AS state_code, 'unsubsidized' AS program, CAST(sum(unsubsidized_loans_originated_amount) AS BIGINT) AS amount, CAST(sum(unsubsidized_loans_originated_count) AS BIGINT) AS loans, CASE WHEN sum(unsubsidized_loans_originated_count) <> 0 THEN sum(unsubsidized_loans_originated_amount) / sum(unsubsidized_loans_originated_count) END AS average FROM s WHERE st IS NOT NULL AND unsubsidized_loans_originated_amount IS NOT NULL AND unsubsidized_loans_originated_count IS NOT NULL GROUP BY st
UNION ALL
SELECT st AS state_code, 'parent_plus' AS program, CAST(sum(parent_plus_loans_originated_amount) AS BIGINT) AS amount, CAST(sum(parent_plus_loans_originated_count) AS BIGINT) AS loans, CASE WHEN sum(parent_plus_loans_originated_count) <> 0 THEN sum(parent_plus_loans_originated_amount) / sum(parent_plus_loans_originated_count) END AS average FROM s WHERE st IS NOT NULL AND parent_plus_loans_originated_amount IS NOT NULL AND parent_plus_loans_originated_count IS NOT NULL GROUP BY st
UNION ALL
SELECT st AS state_code, 'grad_plus' AS program, CAST(sum(grad_plus_loans_originated_amount) AS BIGINT) AS amount, CAST(sum(grad_plus_loans_originated_count) AS BIGINT) AS loans, CASE WHEN sum(grad_plus_loans_originated_count) <> 0 THEN sum(grad_plus_loans_originated_amount) / sum(grad_plus_loans_originated_count) END AS average FROM s WHERE st IS NOT NULL AND grad_plus_loans_originated_amount IS NOT NULL AND grad_plus_loans_originated_count IS NOT NULL GROUP BY st
