-- The ten schools with the most originated dollars per state.
WITH s AS (SELECT nullif(upper(regexp_replace(state_code, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS st, CASE WHEN regexp_full_match(ope_id, '[0-9]+') THEN CASE WHEN length(ope_id) >= 8 THEN ope_id ELSE lpad(ope_id, 8, '0') END ELSE ope_id END AS school, coalesce(subsidized_loans_originated_amount, 0) + coalesce(unsubsidized_loans_originated_amount, 0) + coalesce(parent_plus_loans_originated_amount, 0) + coalesce(grad_plus_loans_originated_amount, 0) AS orig FROM loan_records),
t AS (SELECT st, school, CAST(sum(orig) AS BIGINT) AS total FROM s WHERE st IS NOT NULL AND school IS NOT NULL GROUP BY st, school),
r AS (SELECT st, school, total, row_number() OVER (PARTITION BY st ORDER BY total DESC, school ASC) AS rk FROM t)
SELECT st AS state_code, CAST(rk AS INTEGER) AS rank, school AS ope_id, total FROM r WHERE rk <= 10
