WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS proc_time FROM loan_messages
), m AS (
  SELECT "partition", "offset", proc_time,
         max(proc_time) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM r
)
SELECT "partition", "offset", proc_time, prior_max,
       (epoch_us(prior_max) - epoch_us(proc_time)) / 1e6 AS lateness_seconds
FROM m
WHERE proc_time < prior_max
