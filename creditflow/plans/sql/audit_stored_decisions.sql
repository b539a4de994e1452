WITH t AS (
  SELECT *, CAST(Outstanding_Debt AS DOUBLE) AS d FROM decision_log
), leaf AS (
  SELECT *,
    CASE
      WHEN d <= 1494.26 AND Credit_Mix IS NOT DISTINCT FROM 'Bad' THEN 'L1'
      WHEN d <= 1494.26 AND Credit_Mix IS DISTINCT FROM 'Bad' AND Credit_Mix IS DISTINCT FROM 'Standard' AND Num_Credit_Card <= 5.5 THEN 'L2'
      WHEN d <= 1494.26 AND Credit_Mix IS DISTINCT FROM 'Bad' AND Credit_Mix IS DISTINCT FROM 'Standard' AND Num_Credit_Card > 5.5 THEN 'L3'
      WHEN d <= 1494.26 AND Credit_Mix IS NOT DISTINCT FROM 'Standard' AND Interest_Rate <= 20.5 AND Num_Credit_Card <= 7.5 THEN 'L4'
      WHEN d <= 1494.26 AND Credit_Mix IS NOT DISTINCT FROM 'Standard' AND Interest_Rate <= 20.5 AND Num_Credit_Card > 7.5 THEN 'L5'
      WHEN d <= 1494.26 AND Credit_Mix IS NOT DISTINCT FROM 'Standard' AND Interest_Rate > 20.5 THEN 'L6'
      WHEN (d > 1494.26 OR isnan(d)) AND Interest_Rate <= 14.5 THEN 'L7'
      WHEN (d > 1494.26 OR isnan(d)) AND Interest_Rate > 14.5 THEN 'L8'
    END AS lf
  FROM t
), cur AS (
  SELECT *,
    CASE lf
      WHEN 'L1' THEN ['Poor', 'Nie przyznano pożyczki. Powód: zbyt duża dywersyfikacja posiadanych kredytów.']
      WHEN 'L2' THEN ['Good', '0.05']
      WHEN 'L3' THEN ['Standard', '0.075']
      WHEN 'L4' THEN ['Standard', '0.075']
      WHEN 'L5' THEN ['Poor', 'Nie przyznano pożyczki. Powód: zbyt duża liczba posiadanych kart kredytowych przy aktualnej dywersyfikacji kredytów.']
      WHEN 'L6' THEN ['Poor', 'Nie przyznano pożyczki. Powód: zbyt duże oprocentowanie posiadanych zobowiązań przy aktualnej dywersyfikacja kredytów.']
      WHEN 'L7' THEN ['Standard', '0.075']
      WHEN 'L8' THEN ['Poor', 'Nie przyznano pożyczki. Powód: zbyt duże oprocentowanie posiadanych zobowiązań przy aktulnym długu.']
    END AS current
  FROM leaf
)
SELECT proc_time, ID, log_file, Decision AS stored, current,
  CASE
    WHEN current IS NULL THEN 'unscorable'
    WHEN Decision[1] IS DISTINCT FROM current[1] THEN 'class'
    WHEN current[1] IN ('Good', 'Standard') AND Decision[2] IS DISTINCT FROM current[2] THEN 'rate'
    WHEN current[1] = 'Poor' AND Decision[2] IS DISTINCT FROM current[2] THEN 'reason'
    ELSE 'class'
  END AS mismatch
FROM cur
WHERE current IS NULL OR Decision IS DISTINCT FROM current
