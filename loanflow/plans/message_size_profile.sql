-- Per partition: messages, valid ones, records, batch sizes and bytes.
WITH m AS (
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
SELECT "partition", count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS valid_messages,
       CAST(coalesce(sum(records), 0) AS BIGINT) AS records, CAST(min(records) AS INTEGER) AS min_records,
       CAST(max(records) AS INTEGER) AS max_records, CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS total_bytes
FROM v GROUP BY "partition"
