WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS txt FROM loan_messages
), j AS (
  SELECT "partition", "offset", "timestamp", txt,
         CASE WHEN txt <> '' AND json_valid(txt) THEN
              CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS obj
  FROM r
), f AS (
  SELECT "partition", "offset", "timestamp", txt, obj,
         json_type(obj, '$.ID') AS t_id, json_type(obj, '$.Outstanding_Debt') AS t_debt,
         json_type(obj, '$.Credit_Mix') AS t_mix, json_type(obj, '$.Num_Credit_Card') AS t_cards,
         json_type(obj, '$.Interest_Rate') AS t_rate
  FROM j
), v AS (
  SELECT *,
    CASE WHEN t_cards IN ('UBIGINT', 'BIGINT')
              AND json_extract(obj, '$.Num_Credit_Card')::HUGEINT BETWEEN -2147483648 AND 2147483647
         THEN json_extract(obj, '$.Num_Credit_Card')::INTEGER END AS cards,
    CASE WHEN t_rate IN ('UBIGINT', 'BIGINT')
              AND json_extract(obj, '$.Interest_Rate')::HUGEINT BETWEEN -2147483648 AND 2147483647
         THEN json_extract(obj, '$.Interest_Rate')::INTEGER END AS rate,
    CASE WHEN t_debt IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract(obj, '$.Outstanding_Debt')::DOUBLE AS FLOAT) END AS debt
  FROM f
), d AS (
SELECT "partition", "offset", "timestamp", txt, obj,
  CASE WHEN t_id = 'VARCHAR' THEN json_extract_string(obj, '$.ID')
       WHEN t_id IS NULL OR t_id = 'NULL' THEN NULL
       ELSE json_extract(obj, '$.ID')::VARCHAR END AS ID,
  debt AS Outstanding_Debt,
  CASE WHEN t_mix = 'VARCHAR' THEN json_extract_string(obj, '$.Credit_Mix')
       WHEN t_mix IS NULL OR t_mix = 'NULL' THEN NULL
       ELSE json_extract(obj, '$.Credit_Mix')::VARCHAR END AS Credit_Mix,
  cards AS Num_Credit_Card,
  rate AS Interest_Rate,
  coalesce(txt <> '' AND (obj IS NULL
    OR (t_debt IS NOT NULL AND t_debt <> 'NULL' AND debt IS NULL)
    OR (t_cards IS NOT NULL AND t_cards <> 'NULL' AND cards IS NULL)
    OR (t_rate IS NOT NULL AND t_rate <> 'NULL' AND rate IS NULL)), false) AS corrupt
FROM v
), s AS (
  SELECT *, CAST(Outstanding_Debt AS DOUBLE) AS dd FROM d
), leaf AS (
  SELECT *,
    CASE
      WHEN dd IS NULL THEN NULL
      WHEN dd > 1494.26 OR isnan(dd) THEN
        CASE WHEN Interest_Rate <= 14.5 THEN 'L7' WHEN Interest_Rate > 14.5 THEN 'L8' END
      WHEN Credit_Mix IS NOT DISTINCT FROM 'Bad' THEN 'L1'
      WHEN Credit_Mix IS NOT DISTINCT FROM 'Standard' THEN
        CASE WHEN Interest_Rate > 20.5 THEN 'L6'
             WHEN Interest_Rate <= 20.5 AND Num_Credit_Card <= 7.5 THEN 'L4'
             WHEN Interest_Rate <= 20.5 AND Num_Credit_Card > 7.5 THEN 'L5' END
      ELSE CASE WHEN Num_Credit_Card <= 5.5 THEN 'L2' WHEN Num_Credit_Card > 5.5 THEN 'L3' END
    END AS leaf
  FROM s
), scored AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, leaf,
         CASE WHEN leaf = 'L2' THEN 0.05 WHEN leaf IN ('L3', 'L4', 'L7') THEN 0.075 END::DOUBLE AS rate
  FROM leaf
)
SELECT day, count(*) AS records,
       count(leaf) AS scored,
       count(*) FILTER (WHERE leaf IN ('L2', 'L3', 'L4', 'L7')) AS approved,
       count(*) FILTER (WHERE leaf IN ('L1', 'L5', 'L6', 'L8')) AS refused,
       count(*) FILTER (WHERE leaf IS NULL) AS rejected,
       CASE WHEN count(leaf) > 0
            THEN count(*) FILTER (WHERE leaf IN ('L2', 'L3', 'L4', 'L7')) / count(leaf) END AS approval_rate,
       avg(rate) AS mean_offered_rate
FROM scored
GROUP BY day
