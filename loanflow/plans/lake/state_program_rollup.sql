-- Originated dollars and records per state and program, per state, and nationally.
WITH long AS (
  SELECT nullif(upper(regexp_replace(state_code, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS state_code, 'subsidized' AS program, subsidized_loans_originated_amount AS amount FROM loan_records
  UNION ALL
  SELECT nullif(upper(regexp_replace(state_code, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS state_code, 'unsubsidized' AS program, unsubsidized_loans_originated_amount AS amount FROM loan_records
  UNION ALL
  SELECT nullif(upper(regexp_replace(state_code, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS state_code, 'parent_plus' AS program, parent_plus_loans_originated_amount AS amount FROM loan_records
  UNION ALL
  SELECT nullif(upper(regexp_replace(state_code, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS state_code, 'grad_plus' AS program, grad_plus_loans_originated_amount AS amount FROM loan_records
)
SELECT state_code, program, count(amount) AS records, CAST(sum(amount) AS BIGINT) AS originated_amount,
       CASE WHEN grouping(state_code) = 1 THEN 'national' WHEN grouping(program) = 1 THEN 'state' ELSE 'state_program' END AS level
FROM long WHERE state_code IS NOT NULL
GROUP BY ROLLUP (state_code, program)
