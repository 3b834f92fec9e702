-- Originated dollars, records and schools per award period (from workbook titles) and state.
WITH ok AS (
  SELECT w.path FROM workbook_files w JOIN (SELECT file, bool_or(error IS NOT NULL) AS bad FROM sheet_rows GROUP BY file) s
    ON w.path = s.file
  WHERE ends_with(w.file_name, '.xls') AND NOT s.bad
),
cells AS (
  SELECT r.file, r.row_idx, unnest(r.cells) AS cell, unnest(range(len(r.cells))) AS pos
  FROM sheet_rows r JOIN ok ON r.file = ok.path WHERE r.row_idx IN (4, 5)
),
filled AS (
  SELECT file, row_idx, pos,
         last_value(cell IGNORE NULLS) OVER (PARTITION BY file, row_idx ORDER BY pos
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS part
  FROM cells
),
positions AS (SELECT DISTINCT file, pos FROM filled),
labels AS (
  SELECT p.file, p.pos, t.part AS a, b.part AS b
  FROM positions p
  LEFT JOIN filled t ON t.file = p.file AND t.pos = p.pos AND t.row_idx = 4
  LEFT JOIN filled b ON b.file = p.file AND b.pos = p.pos AND b.row_idx = 5
),
flat AS (
  SELECT file, CAST(pos AS INTEGER) AS position,
         CASE WHEN a IS NULL AND b IS NULL THEN NULL
              ELSE regexp_replace(regexp_replace(concat_ws(' ', regexp_replace(a, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), regexp_replace(b, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') END AS label
  FROM labels
),
known AS (
  SELECT label AS known_label, code AS known_name FROM label_vocabulary WHERE kind = 'identity'
  UNION ALL
  SELECT p.label || s.sep || m.label, p.code || '_' || m.code
  FROM label_vocabulary p, label_vocabulary m, (VALUES (' '), ('_'), ('.')) s(sep)
  WHERE p.kind = 'program' AND m.kind = 'metric'
),
named AS (
  SELECT f.file, f.position, f.label,
         coalesce(k.known_name, nullif(replace(replace(replace(replace(
         regexp_replace(regexp_replace(regexp_replace(lower(label), '[^a-z0-9]', '_', 'g'), '_+', '_', 'g'), '^_+|_+$', '', 'g'),
         '__of_', '_'), '_of_', '_'), 'number_of', 'count'), 'amount_of', 'amount'), ''), 'col_' || CAST(f.position AS VARCHAR)) AS base
  FROM flat f LEFT JOIN known k ON f.label = k.known_label
),
std AS (
SELECT file AS path, position, label,
       CASE WHEN row_number() OVER (PARTITION BY file, base ORDER BY position) = 1 THEN base
            ELSE base || '_' || CAST(row_number() OVER (PARTITION BY file, base ORDER BY position) AS VARCHAR) END AS name
FROM named
),
slots AS (
  SELECT path, max(position) FILTER (WHERE name = 'ope_id') AS slot_ope_id,
         max(position) FILTER (WHERE name = 'school_name') AS slot_school_name,
         max(position) FILTER (WHERE name = 'state_code') AS slot_state_code,
         max(position) FILTER (WHERE name = 'zip_code') AS slot_zip_code,
         max(position) FILTER (WHERE name = 'school_type') AS slot_school_type,
         max(position) FILTER (WHERE name = 'subsidized_recipients') AS slot_subsidized_recipients,
         max(position) FILTER (WHERE name = 'subsidized_loans_originated_count') AS slot_subsidized_loans_originated_count,
         max(position) FILTER (WHERE name = 'subsidized_loans_originated_amount') AS slot_subsidized_loans_originated_amount,
         max(position) FILTER (WHERE name = 'subsidized_disbursements_count') AS slot_subsidized_disbursements_count,
         max(position) FILTER (WHERE name = 'subsidized_disbursements_amount') AS slot_subsidized_disbursements_amount,
         max(position) FILTER (WHERE name = 'unsubsidized_recipients') AS slot_unsubsidized_recipients,
         max(position) FILTER (WHERE name = 'unsubsidized_loans_originated_count') AS slot_unsubsidized_loans_originated_count,
         max(position) FILTER (WHERE name = 'unsubsidized_loans_originated_amount') AS slot_unsubsidized_loans_originated_amount,
         max(position) FILTER (WHERE name = 'unsubsidized_disbursements_count') AS slot_unsubsidized_disbursements_count,
         max(position) FILTER (WHERE name = 'unsubsidized_disbursements_amount') AS slot_unsubsidized_disbursements_amount,
         max(position) FILTER (WHERE name = 'parent_plus_recipients') AS slot_parent_plus_recipients,
         max(position) FILTER (WHERE name = 'parent_plus_loans_originated_count') AS slot_parent_plus_loans_originated_count,
         max(position) FILTER (WHERE name = 'parent_plus_loans_originated_amount') AS slot_parent_plus_loans_originated_amount,
         max(position) FILTER (WHERE name = 'parent_plus_disbursements_count') AS slot_parent_plus_disbursements_count,
         max(position) FILTER (WHERE name = 'parent_plus_disbursements_amount') AS slot_parent_plus_disbursements_amount,
         max(position) FILTER (WHERE name = 'grad_plus_recipients') AS slot_grad_plus_recipients,
         max(position) FILTER (WHERE name = 'grad_plus_loans_originated_count') AS slot_grad_plus_loans_originated_count,
         max(position) FILTER (WHERE name = 'grad_plus_loans_originated_amount') AS slot_grad_plus_loans_originated_amount,
         max(position) FILTER (WHERE name = 'grad_plus_disbursements_count') AS slot_grad_plus_disbursements_count,
         max(position) FILTER (WHERE name = 'grad_plus_disbursements_amount') AS slot_grad_plus_disbursements_amount
  FROM std GROUP BY path
),
body AS (
  SELECT r.file AS path, r.row_idx, r.cells FROM sheet_rows r JOIN ok ON r.file = ok.path
  WHERE r.row_idx >= 6 AND len(list_filter(r.cells, lambda x: x IS NOT NULL)) > 0
),
periods AS (
  SELECT file, min({'y': regexp_extract(t, 'Award Year ([0-9]{4}-[0-9]{4}),? Quarter ([0-9])', 1),
                     'q': CAST(regexp_extract(t, 'Award Year ([0-9]{4}-[0-9]{4}),? Quarter ([0-9])', 2) AS INTEGER)}) AS p
  FROM (SELECT file, array_to_string(list_filter(cells, lambda x: x IS NOT NULL), ' ') AS t FROM sheet_rows WHERE row_idx < 4)
  WHERE regexp_matches(t, 'Award Year ([0-9]{4}-[0-9]{4}),? Quarter ([0-9])')
  GROUP BY file
),
clean AS (
  SELECT body.path, upper(regexp_replace(cells[slot_state_code + 1], '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS state_code, CASE WHEN CASE WHEN TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6)) = floor(TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6))) THEN CAST(TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6)) AS DECIMAL(38,0)) END IS NULL THEN cells[slot_ope_id + 1] WHEN CAST(CASE WHEN TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6)) = floor(TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6))) THEN CAST(TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS VARCHAR) LIKE '-%' THEN '-' || (CASE WHEN length(CAST(CASE WHEN TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6)) = floor(TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6))) THEN CAST(TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS VARCHAR)) - 1 >= 7 THEN substr(CAST(CASE WHEN TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6)) = floor(TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6))) THEN CAST(TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS VARCHAR), 2) ELSE lpad(substr(CAST(CASE WHEN TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6)) = floor(TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6))) THEN CAST(TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS VARCHAR), 2), 7, '0') END) ELSE (CASE WHEN length(CAST(CASE WHEN TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6)) = floor(TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6))) THEN CAST(TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS VARCHAR)) >= 8 THEN CAST(CASE WHEN TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6)) = floor(TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6))) THEN CAST(TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS VARCHAR) ELSE lpad(CAST(CASE WHEN TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6)) = floor(TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6))) THEN CAST(TRY_CAST(cells[slot_ope_id + 1] AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS VARCHAR), 8, '0') END) END AS ope_id,
         coalesce(TRY_CAST(TRY_CAST(regexp_replace(cells[slot_subsidized_loans_originated_amount + 1], '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)) AS BIGINT), 0) + coalesce(TRY_CAST(TRY_CAST(regexp_replace(cells[slot_unsubsidized_loans_originated_amount + 1], '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)) AS BIGINT), 0) + coalesce(TRY_CAST(TRY_CAST(regexp_replace(cells[slot_parent_plus_loans_originated_amount + 1], '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)) AS BIGINT), 0) + coalesce(TRY_CAST(TRY_CAST(regexp_replace(cells[slot_grad_plus_loans_originated_amount + 1], '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)) AS BIGINT), 0) AS originated
  FROM body JOIN slots USING (path)
)
SELECT periods.p.y AS award_year, periods.p.q AS quarter, state_code, count(*) AS records, count(DISTINCT ope_id) AS schools,
       CAST(sum(originated) AS BIGINT) AS originated_amount
FROM clean LEFT JOIN periods ON clean.path = periods.file
WHERE state_code IS NOT NULL AND state_code <> ''
GROUP BY 1, 2, 3
