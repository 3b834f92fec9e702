-- Originated versus disbursed dollars per state over complete pairs.
WITH s AS (SELECT nullif(upper(regexp_replace(state_code, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS st, CASE WHEN subsidized_loans_originated_amount IS NOT NULL AND subsidized_disbursements_amount IS NOT NULL THEN subsidized_loans_originated_amount ELSE 0 END + CASE WHEN unsubsidized_loans_originated_amount IS NOT NULL AND unsubsidized_disbursements_amount IS NOT NULL THEN unsubsidized_loans_originated_amount ELSE 0 END + CASE WHEN parent_plus_loans_originated_amount IS NOT NULL AND parent_plus_disbursements_amount IS NOT NULL THEN parent_plus_loans_originated_amount ELSE 0 END + CASE WHEN grad_plus_loans_originated_amount IS NOT NULL AND grad_plus_disbursements_amount IS NOT NULL THEN grad_plus_loans_originated_amount ELSE 0 END AS o, CASE WHEN subsidized_loans_originated_amount IS NOT NULL AND subsidized_disbursements_amount IS NOT NULL THEN subsidized_disbursements_amount ELSE 0 END + CASE WHEN unsubsidized_loans_originated_amount IS NOT NULL AND unsubsidized_disbursements_amount IS NOT NULL THEN unsubsidized_disbursements_amount ELSE 0 END + CASE WHEN parent_plus_loans_originated_amount IS NOT NULL AND parent_plus_disbursements_amount IS NOT NULL THEN parent_plus_disbursements_amount ELSE 0 END + CASE WHEN grad_plus_loans_originated_amount IS NOT NULL AND grad_plus_disbursements_amount IS NOT NULL THEN grad_plus_disbursements_amount ELSE 0 END AS d FROM loan_records),
a AS (SELECT st, CAST(sum(o) AS BIGINT) AS originated, CAST(sum(d) AS BIGINT) AS disbursed FROM s WHERE st IS NOT NULL GROUP BY st)
SELECT st AS state_code, originated, disbursed, originated - disbursed AS gap, CASE WHEN originated <> 0 THEN disbursed / originated END AS ratio FROM a
