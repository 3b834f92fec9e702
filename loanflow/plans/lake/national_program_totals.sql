-- National totals per program and the schools that originated loans in it.
WITH s AS (SELECT CASE WHEN regexp_full_match(ope_id, '[0-9]+') THEN CASE WHEN length(ope_id) >= 8 THEN ope_id ELSE lpad(ope_id, 8, '0') END ELSE ope_id END AS school, * FROM loan_records WHERE NOT coalesce(upper(regexp_replace(school_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'TOTALS', false))
SELECT 'subsidized' AS program, CAST(sum(subsidized_recipients) AS BIGINT) AS recipients, CAST(sum(subsidized_loans_originated_count) AS BIGINT) AS loans_originated_count, CAST(sum(subsidized_loans_originated_amount) AS BIGINT) AS loans_originated_amount, CAST(sum(subsidized_disbursements_count) AS BIGINT) AS disbursements_count, CAST(sum(subsidized_disbursements_amount) AS BIGINT) AS disbursements_amount, count(DISTINCT CASE WHEN subsidized_loans_originated_amount > 0 THEN school END) AS schools FROM s
UNION ALL
SELECT 'unsubsidized' AS program, CAST(sum(unsubsidized_recipients) AS BIGINT) AS recipients, CAST(sum(unsubsidized_loans_originated_count) AS BIGINT) AS loans_originated_count, CAST(sum(unsubsidized_loans_originated_amount) AS BIGINT) AS loans_originated_amount, CAST(sum(unsubsidized_disbursements_count) AS BIGINT) AS disbursements_count, CAST(sum(unsubsidized_disbursements_amount) AS BIGINT) AS disbursements_amount, count(DISTINCT CASE WHEN unsubsidized_loans_originated_amount > 0 THEN school END) AS schools FROM s
UNION ALL
SELECT 'parent_plus' AS program, CAST(sum(parent_plus_recipients) AS BIGINT) AS recipients, CAST(sum(parent_plus_loans_originated_count) AS BIGINT) AS loans_originated_count, CAST(sum(parent_plus_loans_originated_amount) AS BIGINT) AS loans_originated_amount, CAST(sum(parent_plus_disbursements_count) AS BIGINT) AS disbursements_count, CAST(sum(parent_plus_disbursements_amount) AS BIGINT) AS disbursements_amount, count(DISTINCT CASE WHEN parent_plus_loans_originated_amount > 0 THEN school END) AS schools FROM s
UNION ALL
SELECT 'grad_plus' AS program, CAST(sum(grad_plus_recipients) AS BIGINT) AS recipients, CAST(sum(grad_plus_loans_originated_count) AS BIGINT) AS loans_originated_count, CAST(sum(grad_plus_loans_originated_amount) AS BIGINT) AS loans_originated_amount, CAST(sum(grad_plus_disbursements_count) AS BIGINT) AS disbursements_count, CAST(sum(grad_plus_disbursements_amount) AS BIGINT) AS disbursements_amount, count(DISTINCT CASE WHEN grad_plus_loans_originated_amount > 0 THEN school END) AS schools FROM s
