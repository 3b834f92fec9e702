-- Rows at each stage, from landing files to the lake.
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
m AS (
  SELECT "partition", "offset", "timestamp", value, decode(value) AS raw,
         regexp_replace(decode(value), '\bNaN\b', 'null', 'g') AS fixed
  FROM loan_messages
),
c AS (
  SELECT *,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN NOT json_valid(fixed) THEN 'not_json'
              WHEN json_type(fixed) = 'OBJECT' THEN NULL
              WHEN json_type(fixed) = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(CAST(json_extract(fixed, '$[*]') AS JSON[]),
                                                             lambda x: json_type(x) = 'OBJECT')), true) THEN NULL
              ELSE 'bad_shape' END AS reason
  FROM m
),
v AS (
  SELECT *, CASE WHEN reason IS NULL THEN
                 CASE WHEN json_type(fixed) = 'OBJECT' THEN 1 ELSE CAST(json_array_length(fixed) AS INTEGER) END
            END AS records
  FROM c
)
SELECT 'landing_files' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM workbook_files
UNION ALL SELECT 'counted_files', count(*) FROM st WHERE status <> 'ignored'
UNION ALL SELECT 'unreadable_files', count(*) FROM st WHERE status IN ('unreadable', 'empty')
UNION ALL SELECT 'body_rows', CAST(coalesce(sum(body_rows), 0) AS BIGINT) FROM st WHERE status = 'ok'
UNION ALL SELECT 'messages', count(*) FROM v
UNION ALL SELECT 'valid_messages', count(*) FROM v WHERE reason IS NULL
UNION ALL SELECT 'records', CAST(coalesce(sum(records), 0) AS BIGINT) FROM v
UNION ALL SELECT 'lake_rows', count(*) FROM loan_records
