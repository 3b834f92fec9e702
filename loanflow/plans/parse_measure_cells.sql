-- Every measure cell of every body row read by the lenient money rule.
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
         WHERE st.status = 'ok' AND r.row_idx >= 6 AND len(list_filter(r.cells, lambda x: x IS NOT NULL)) > 0),
w AS (SELECT file, max(len(cells)) AS width FROM sheet_rows WHERE row_idx = 5 GROUP BY file),
c AS (SELECT body.path, body.row_idx, body.cells, unnest(range(5, w.width)) AS position FROM body JOIN w ON body.path = w.file)
SELECT path, row_idx, CAST(position AS INTEGER) AS position, cells[position + 1] AS raw,
       coalesce(TRY_CAST(regexp_replace(cells[position + 1], '[^0-9.\-]', '', 'g') AS DECIMAL(38,6)), CAST(0 AS DECIMAL(38,6))) AS value
FROM c
