-- The five identity cells of every body row, cleaned.
WITH s AS (SELECT file, count(*) AS n, bool_or(error IS NOT NULL) AS bad, max(error) AS err,
                  count(*) FILTER (WHERE row_idx >= 6 AND len(list_filter(cells, lambda x: x IS NOT NULL)) > 0) AS body_rows,
                  count(*) FILTER (WHERE row_idx >= 6 AND coalesce(len(list_filter(cells, lambda x: x IS NOT NULL)), 0) = 0) AS blank_rows,
                  count(*) FILTER (WHERE row_idx >= 6 AND len(list_filter(cells, lambda x: x IS NOT NULL)) > 0
                                   AND lower(regexp_replace(cells[2], '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'totals') AS totals_rows
           FROM sheet_rows GROUP BY file),
st AS (SELECT w.path, w.file_name, w.size_bytes, s.err, s.body_rows, s.blank_rows, s.totals_rows,
              CASE WHEN NOT ends_with(w.file_name, '.xls') THEN 'ignored' WHEN coalesce(s.bad, false) THEN 'unreadable'
                   WHEN s.n IS NULL THEN 'empty' ELSE 'ok' END AS status
       FROM workbook_files w LEFT JOIN s ON w.path = s.file),
body AS (SELECT r.file AS path, st.file_name, r.row_idx, r.cells FROM sheet_rows r JOIN st ON r.file = st.path
         WHERE st.status = 'ok' AND r.row_idx >= 6 AND len(list_filter(r.cells, lambda x: x IS NOT NULL)) > 0)
SELECT path, row_idx, CASE WHEN cells[1] IS NULL THEN NULL
  WHEN TRY_CAST(cells[1] AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(cells[1] AS DECIMAL(38,6)) = floor(TRY_CAST(cells[1] AS DECIMAL(38,6))) THEN
    (CASE WHEN TRY_CAST(cells[1] AS DECIMAL(38,6)) < 0 THEN '-' ELSE '' END) ||
    (CASE WHEN length(CAST(abs(CAST(TRY_CAST(cells[1] AS DECIMAL(38,6)) AS DECIMAL(38,0))) AS VARCHAR)) >= (CASE WHEN TRY_CAST(cells[1] AS DECIMAL(38,6)) < 0 THEN 7 ELSE 8 END)
          THEN CAST(abs(CAST(TRY_CAST(cells[1] AS DECIMAL(38,6)) AS DECIMAL(38,0))) AS VARCHAR)
          ELSE lpad(CAST(abs(CAST(TRY_CAST(cells[1] AS DECIMAL(38,6)) AS DECIMAL(38,0))) AS VARCHAR), CASE WHEN TRY_CAST(cells[1] AS DECIMAL(38,6)) < 0 THEN 7 ELSE 8 END, '0') END)
  ELSE cells[1] END AS ope_id, upper(regexp_replace(cells[2], '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS school_name, upper(regexp_replace(cells[3], '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS state_code,
       cells[4] AS zip_code, upper(regexp_replace(cells[5], '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS school_type
FROM body
