-- One flat label per header position of each readable workbook.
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
)
SELECT file AS path, position, label FROM flat
