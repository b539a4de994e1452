WITH l AS (
  SELECT source_file, line_no, regexp_replace(line, '\r$', '') AS line FROM application_lines
), t AS (
  SELECT source_file, line_no,
         list_transform(regexp_extract_all(line, '(?:^|;)("(?:[^"]|"")*"|[^;]*)', 1),
                        lambda x: NULLIF(CASE WHEN x LIKE '"%"' AND length(x) >= 2
                                         THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                         ELSE x END, '')) AS f
  FROM l WHERE line_no <> 1 AND line <> ''
), typed AS (
  SELECT source_file, line_no, len(f) AS n, f[1] AS ID, f[14] AS Credit_Mix,
         CASE WHEN regexp_matches(trim(f[7], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[7], ' ') AS INTEGER) END AS Num_Credit_Card,
         CASE WHEN regexp_matches(trim(f[8], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[8], ' ') AS INTEGER) END AS Interest_Rate,
         CASE WHEN regexp_matches(replace(trim(f[15], ' '), ',', '.'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN CAST(CAST(replace(trim(f[15], ' '), ',', '.') AS DOUBLE) AS FLOAT) END AS Outstanding_Debt
  FROM t
), v AS (
  SELECT *, CAST(Outstanding_Debt AS DOUBLE) AS d FROM typed
  WHERE n >= 15 AND Num_Credit_Card IS NOT NULL AND Interest_Rate IS NOT NULL AND Outstanding_Debt IS NOT NULL
), leaf AS (
  SELECT *,
    CASE
      WHEN d > 1494.26 OR isnan(d) THEN CASE WHEN Interest_Rate <= 14.5 THEN 'L7' ELSE 'L8' END
      WHEN Credit_Mix IS NOT DISTINCT FROM 'Bad' THEN 'L1'
      WHEN Credit_Mix IS NOT DISTINCT FROM 'Standard' THEN
        CASE WHEN Interest_Rate > 20.5 THEN 'L6' WHEN Num_Credit_Card <= 7.5 THEN 'L4' ELSE 'L5' END
      ELSE CASE WHEN Num_Credit_Card <= 5.5 THEN 'L2' ELSE 'L3' END
    END AS lf
  FROM v
)
SELECT source_file, line_no, ID, Outstanding_Debt, Credit_Mix, Num_Credit_Card, Interest_Rate,
  CASE lf
    WHEN 'L1' THEN ['Poor', 'Nie przyznano pożyczki. Powód: zbyt duża dywersyfikacja posiadanych kredytów.']
    WHEN 'L2' THEN ['Good', '0.05']
    WHEN 'L3' THEN ['Standard', '0.075']
    WHEN 'L4' THEN ['Standard', '0.075']
    WHEN 'L5' THEN ['Poor', 'Nie przyznano pożyczki. Powód: zbyt duża liczba posiadanych kart kredytowych przy aktualnej dywersyfikacji kredytów.']
    WHEN 'L6' THEN ['Poor', 'Nie przyznano pożyczki. Powód: zbyt duże oprocentowanie posiadanych zobowiązań przy aktualnej dywersyfikacja kredytów.']
    WHEN 'L7' THEN ['Standard', '0.075']
    WHEN 'L8' THEN ['Poor', 'Nie przyznano pożyczki. Powód: zbyt duże oprocentowanie posiadanych zobowiązań przy aktulnym długu.']
  END AS Decision
FROM leaf
