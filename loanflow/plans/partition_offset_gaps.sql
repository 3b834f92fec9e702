-- Per partition: offset range, messages, distinct offsets and missing offsets.
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM loan_messages GROUP BY "partition"
