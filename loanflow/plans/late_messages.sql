-- Messages whose producer time is earlier than that of an earlier offset in the same partition.
WITH m AS (
  SELECT "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM loan_messages
)
SELECT "partition", "offset", "timestamp", prior_max, epoch_us(prior_max) - epoch_us("timestamp") AS lateness_us
FROM m WHERE "timestamp" < prior_max
