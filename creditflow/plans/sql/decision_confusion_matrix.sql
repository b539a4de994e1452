WITH t AS (
  SELECT Decision[1] AS stored_class, CAST(Outstanding_Debt AS DOUBLE) AS d, Credit_Mix AS m,
         Num_Credit_Card AS c, Interest_Rate AS i
  FROM decision_log
), cur AS (
  SELECT stored_class,
    CASE
      WHEN d IS NULL THEN 'REJECT'
      WHEN isnan(d) OR d > 1494.26 THEN
        CASE WHEN i IS NULL THEN 'REJECT' WHEN i <= 14.5 THEN 'Standard' ELSE 'Poor' END
      WHEN m IS NOT DISTINCT FROM 'Bad' THEN 'Poor'
      WHEN m IS NOT DISTINCT FROM 'Standard' THEN
        CASE WHEN i IS NULL THEN 'REJECT' WHEN i > 20.5 THEN 'Poor'
             WHEN c IS NULL THEN 'REJECT' WHEN c <= 7.5 THEN 'Standard' ELSE 'Poor' END
      ELSE CASE WHEN c IS NULL THEN 'REJECT' WHEN c <= 5.5 THEN 'Good' ELSE 'Standard' END
    END AS current_class
  FROM t
)
SELECT stored_class, current_class, count(*) AS rows,
       count(*) / (SELECT count(*) FROM decision_log) AS share
FROM cur
GROUP BY stored_class, current_class
