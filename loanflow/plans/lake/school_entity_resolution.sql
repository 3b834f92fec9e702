-- Distinct school identities linked through a shared id or a shared name, zip and state.
WITH RECURSIVE ids AS (
  SELECT *, row_number() OVER (ORDER BY ope_id NULLS FIRST, name NULLS FIRST, zip5 NULLS FIRST, state NULLS FIRST) AS id
  FROM (
    SELECT DISTINCT CASE WHEN regexp_full_match(ope_id, '[0-9]+') THEN CASE WHEN length(ope_id) >= 8 THEN ope_id ELSE lpad(ope_id, 8, '0') END ELSE ope_id END AS ope_id, upper(regexp_replace(regexp_replace(school_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS name, substr(zip_code, 1, 5) AS zip5, upper(regexp_replace(state_code, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS state
    FROM loan_records
    WHERE NOT coalesce(upper(regexp_replace(school_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'TOTALS', false)
  )
),
keys AS (
  SELECT id, 'o|' || ope_id AS k FROM ids WHERE ope_id IS NOT NULL
  UNION ALL
  SELECT id, 'n|' || name || '|' || zip5 || '|' || state FROM ids
  WHERE name IS NOT NULL AND zip5 IS NOT NULL AND state IS NOT NULL
),
edges AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM keys a JOIN keys b ON a.k = b.k),
reach(id, label) AS (
  SELECT id, id FROM ids
  UNION
  SELECT e.dst, r.label FROM reach r JOIN edges e ON r.id = e.src
),
component AS (SELECT id, min(label) AS c FROM reach GROUP BY id),
grouped AS (
  SELECT ids.*, component.c FROM ids JOIN component USING (id)
)
SELECT ope_id, name, zip5, state, min(ope_id) OVER (PARTITION BY c) AS entity, count(*) OVER (PARTITION BY c) AS group_size
FROM grouped
