-- Each workbook's Totals row against the sum of its other body rows, per measure position.
WITH ok AS (
  SELECT w.path FROM workbook_files w JOIN (SELECT file, bool_or(error IS NOT NULL) AS bad FROM sheet_rows GROUP BY file) s
    ON w.path = s.file
  WHERE ends_with(w.file_name, '.xls') AND NOT s.bad
),
body AS (
  SELECT r.file, r.row_idx, r.cells FROM sheet_rows r JOIN ok ON r.file = ok.path
  WHERE r.row_idx >= 6 AND len(list_filter(r.cells, lambda x: x IS NOT NULL)) > 0
),
footer AS (
  SELECT file, max(row_idx) AS footer_row FROM body WHERE lower(regexp_replace(cells[2], '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'totals' GROUP BY file
),
width AS (SELECT file, max(len(cells)) AS width FROM sheet_rows WHERE row_idx = 5 GROUP BY file),
cells AS (
  SELECT b.file, b.row_idx, f.footer_row, unnest(range(5, w.width)) AS position, b.cells
  FROM body b JOIN footer f ON b.file = f.file JOIN width w ON b.file = w.file WHERE w.width > 5
),
sums AS (
  SELECT file, position,
         max(CASE WHEN row_idx = footer_row THEN coalesce(TRY_CAST(regexp_replace(cells[position + 1], '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)), CAST(0 AS DECIMAL(38,6))) END) AS footer_value,
         coalesce(sum(CASE WHEN row_idx <> footer_row THEN coalesce(TRY_CAST(regexp_replace(cells[position + 1], '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)), CAST(0 AS DECIMAL(38,6))) END), 0) AS body_sum
  FROM cells GROUP BY file, position
)
SELECT file AS path, CAST(position AS INTEGER) AS position, CAST(footer_value AS DECIMAL(38,6)) AS footer_value,
       CAST(body_sum AS DECIMAL(38,6)) AS body_sum, CAST(footer_value - body_sum AS DECIMAL(38,6)) AS difference,
       footer_value - body_sum = 0 AS matches
FROM sums
