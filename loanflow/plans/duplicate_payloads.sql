-- Payloads published more than once, with the first copy's position.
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
SELECT CAST(min({'p': "partition", 'o': "offset"}).p AS INTEGER) AS first_partition,
       min({'p': "partition", 'o': "offset"}).o AS first_offset, count(*) AS copies,
       CAST(octet_length(value) AS INTEGER) AS bytes, CAST(max(records) AS INTEGER) AS records
FROM v WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
