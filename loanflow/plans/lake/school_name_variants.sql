-- Schools reported under two or more spellings of their name.
WITH s AS (SELECT DISTINCT CASE WHEN regexp_full_match(ope_id, '[0-9]+') THEN CASE WHEN length(ope_id) >= 8 THEN ope_id ELSE lpad(ope_id, 8, '0') END ELSE ope_id END AS school, school_name FROM loan_records WHERE school_name IS NOT NULL)
SELECT school AS ope_id, count(*) AS variants, list_sort(list(school_name)) AS names,
       CAST(count(DISTINCT upper(regexp_replace(regexp_replace(school_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS BIGINT) AS normalized_variants
FROM s WHERE school IS NOT NULL GROUP BY school HAVING count(*) >= 2
