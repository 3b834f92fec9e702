-- Each state's share of national originated dollars.
WITH s AS (SELECT nullif(upper(regexp_replace(state_code, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS st, coalesce(subsidized_loans_originated_amount, 0) + coalesce(unsubsidized_loans_originated_amount, 0) + coalesce(parent_plus_loans_originated_amount, 0) + coalesce(grad_plus_loans_originated_amount, 0) AS orig FROM loan_records),
a AS (SELECT st, CAST(sum(orig) AS BIGINT) AS amount FROM s WHERE st IS NOT NULL GROUP BY st)
SELECT st AS state_code, amount, CASE WHEN sum(amount) OVER () <> 0 THEN amount / sum(amount) OVER () END AS share FROM a
