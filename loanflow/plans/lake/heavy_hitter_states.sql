-- States holding at least 5% of the rows with a usable state, with their exact shares.
WITH s AS (SELECT nullif(upper(regexp_replace(state_code, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS st FROM loan_records),
c AS (SELECT st, count(*) AS n, sum(count(*)) OVER () AS total FROM s WHERE st IS NOT NULL GROUP BY st)
SELECT st AS state_code, n / total AS share FROM c WHERE n / total >= 0.05
