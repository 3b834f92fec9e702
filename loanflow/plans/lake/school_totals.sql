-- One line of totals per school.
WITH s AS (SELECT CASE WHEN regexp_full_match(ope_id, '[0-9]+') THEN CASE WHEN length(ope_id) >= 8 THEN ope_id ELSE lpad(ope_id, 8, '0') END ELSE ope_id END AS school, coalesce(subsidized_loans_originated_amount, 0) + coalesce(unsubsidized_loans_originated_amount, 0) + coalesce(parent_plus_loans_originated_amount, 0) + coalesce(grad_plus_loans_originated_amount, 0) AS orig, coalesce(subsidized_disbursements_amount, 0) + coalesce(unsubsidized_disbursements_amount, 0) + coalesce(parent_plus_disbursements_amount, 0) + coalesce(grad_plus_disbursements_amount, 0) AS disb, processed_timestamp, upper(regexp_replace(state_code, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS st FROM loan_records)
SELECT school AS ope_id, count(*) AS records, CAST(sum(orig) AS BIGINT) AS originated_amount, CAST(sum(disb) AS BIGINT) AS disbursed_amount,
       min(processed_timestamp) AS first_processed, max(processed_timestamp) AS last_processed,
       coalesce(list_sort(list_distinct(list(st) FILTER (WHERE st IS NOT NULL))), []::VARCHAR[]) AS states
FROM s WHERE school IS NOT NULL GROUP BY school
