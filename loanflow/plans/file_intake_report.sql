-- One line per landing file with its status and row counts.
WITH s AS (SELECT file, count(*) AS n, bool_or(error IS NOT NULL) AS bad, max(error) AS err,
                  count(*) FILTER (WHERE row_idx >= 6 AND len(list_filter(cells, lambda x: x IS NOT NULL)) > 0) AS body_rows,
                  count(*) FILTER (WHERE row_idx >= 6 AND coalesce(len(list_filter(cells, lambda x: x IS NOT NULL)), 0) = 0) AS blank_rows,
                  count(*) FILTER (WHERE row_idx >= 6 AND len(list_filter(cells, lambda x: x IS NOT NULL)) > 0
                                   AND lower(regexp_replace(cells[2], '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'totals') AS totals_rows
           FROM sheet_rows GROUP BY file),
st AS (SELECT w.path, w.file_name, w.size_bytes, s.err, s.body_rows, s.blank_rows, s.totals_rows,
              CASE WHEN NOT ends_with(w.file_name, '.xls') THEN 'ignored' WHEN coalesce(s.bad, false) THEN 'unreadable'
                   WHEN s.n IS NULL THEN 'empty' ELSE 'ok' END AS status
       FROM workbook_files w LEFT JOIN s ON w.path = s.file)
SELECT path, status, CASE WHEN status = 'ok' THEN body_rows END AS body_rows,
       CASE WHEN status = 'ok' THEN blank_rows END AS blank_rows, CASE WHEN status = 'ok' THEN totals_rows END AS totals_rows
FROM st
