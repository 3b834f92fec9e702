-- Exact nearest-rank percentiles of originated dollars per record by program.
WITH v AS (
  SELECT 'subsidized' AS program, subsidized_loans_originated_amount AS amount FROM loan_records WHERE NOT coalesce(upper(regexp_replace(school_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'TOTALS', false) AND subsidized_loans_originated_amount IS NOT NULL
UNION ALL
  SELECT 'unsubsidized' AS program, unsubsidized_loans_originated_amount AS amount FROM loan_records WHERE NOT coalesce(upper(regexp_replace(school_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'TOTALS', false) AND unsubsidized_loans_originated_amount IS NOT NULL
UNION ALL
  SELECT 'parent_plus' AS program, parent_plus_loans_originated_amount AS amount FROM loan_records WHERE NOT coalesce(upper(regexp_replace(school_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'TOTALS', false) AND parent_plus_loans_originated_amount IS NOT NULL
UNION ALL
  SELECT 'grad_plus' AS program, grad_plus_loans_originated_amount AS amount FROM loan_records WHERE NOT coalesce(upper(regexp_replace(school_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'TOTALS', false) AND grad_plus_loans_originated_amount IS NOT NULL
),
h AS (SELECT program, amount, count(*) AS w FROM v WHERE amount > 0 GROUP BY program, amount),
c AS (SELECT program, amount, sum(w) OVER (PARTITION BY program ORDER BY amount) AS through,
             sum(w) OVER (PARTITION BY program) AS n FROM h)
SELECT program, CAST(n AS BIGINT) AS n,
       CAST(min(amount) FILTER (WHERE through >= (n * 50 + 99) // 100) AS BIGINT) AS p50,
       CAST(min(amount) FILTER (WHERE through >= (n * 90 + 99) // 100) AS BIGINT) AS p90,
       CAST(min(amount) FILTER (WHERE through >= (n * 99 + 99) // 100) AS BIGINT) AS p99
FROM c GROUP BY program, n
