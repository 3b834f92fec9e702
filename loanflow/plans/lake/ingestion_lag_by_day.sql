-- Daily lag between processing and arrival in the lake.
WITH s AS (SELECT CAST(ingestion_timestamp AS DATE) AS day,
                  (epoch_us(ingestion_timestamp) - epoch_us(processed_timestamp)) / 1000000.0 AS lag FROM loan_records)
SELECT day, count(*) AS rows, CAST(min(lag) AS DOUBLE) AS min_lag, CAST(max(lag) AS DOUBLE) AS max_lag,
       CAST(avg(lag) AS DOUBLE) AS avg_lag, count(*) FILTER (WHERE lag > 86400) AS late_rows
FROM s GROUP BY day
