-- Rows and dollars by state, once schools that agree on a state have lent it to their rows without one.
WITH s AS (
  SELECT nullif(CASE WHEN regexp_full_match(ope_id, '[0-9]+') AND length(ope_id) < 8 THEN lpad(ope_id, 8, '0') ELSE ope_id END, '') AS school, (coalesce(subsidized_loans_originated_amount, 0) + coalesce(unsubsidized_loans_originated_amount, 0) + coalesce(parent_plus_loans_originated_amount, 0) + coalesce(grad_plus_loans_originated_amount, 0)) AS amount,
         nullif(upper(regexp_replace(state_code, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS state
  FROM loan_records
), agreed AS (
  SELECT school, min(state) AS state FROM s
  WHERE state IS NOT NULL AND regexp_replace(school, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g') <> ''
  GROUP BY school HAVING min(state) = max(state)
), r AS (
  SELECT coalesce(s.state, agreed.state) AS state_code, s.state IS NULL AND agreed.state IS NOT NULL AS repaired, amount
  FROM s LEFT JOIN agreed ON s.school = agreed.school
)
SELECT state_code, count(*) FILTER (NOT repaired) AS reported_rows, count(*) FILTER (repaired) AS repaired_rows,
       CAST(coalesce(sum(amount) FILTER (NOT repaired), 0) AS BIGINT) AS reported_amount,
       CAST(coalesce(sum(amount) FILTER (repaired), 0) AS BIGINT) AS repaired_amount
FROM r GROUP BY state_code
