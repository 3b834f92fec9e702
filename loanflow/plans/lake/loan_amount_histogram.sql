-- Originated dollars per record by program in powers-of-ten buckets.
WITH v AS (
  SELECT 'subsidized' AS program, subsidized_loans_originated_amount AS amount FROM loan_records WHERE NOT coalesce(upper(regexp_replace(school_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'TOTALS', false) AND subsidized_loans_originated_amount IS NOT NULL
UNION ALL
  SELECT 'unsubsidized' AS program, unsubsidized_loans_originated_amount AS amount FROM loan_records WHERE NOT coalesce(upper(regexp_replace(school_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'TOTALS', false) AND unsubsidized_loans_originated_amount IS NOT NULL
UNION ALL
  SELECT 'parent_plus' AS program, parent_plus_loans_originated_amount AS amount FROM loan_records WHERE NOT coalesce(upper(regexp_replace(school_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'TOTALS', false) AND parent_plus_loans_originated_amount IS NOT NULL
UNION ALL
  SELECT 'grad_plus' AS program, grad_plus_loans_originated_amount AS amount FROM loan_records WHERE NOT coalesce(upper(regexp_replace(school_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'TOTALS', false) AND grad_plus_loans_originated_amount IS NOT NULL
)
SELECT program, CAST(CASE WHEN amount <= 0 THEN -1 ELSE length(CAST(amount AS VARCHAR)) - 1 END AS INTEGER) AS bucket,
       count(*) AS records, CAST(sum(amount) AS BIGINT) AS amount
FROM v GROUP BY 1, 2
