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
              THEN CAST(replace(trim(f[15], ' '), ',', '.') AS DOUBLE) END AS Outstanding_Debt
  FROM t
)
SELECT source_file, line_no, ID, Outstanding_Debt, Credit_Mix, Num_Credit_Card, Interest_Rate,
       (n >= 15 AND Num_Credit_Card IS NOT NULL AND Interest_Rate IS NOT NULL
        AND Outstanding_Debt IS NOT NULL) AS valid
FROM typed
