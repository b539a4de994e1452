WITH l AS (
  SELECT source_file, line_no, regexp_replace(line, '\r$', '') AS line FROM application_lines
), t AS (
  SELECT source_file, line_no, line,
         list_transform(regexp_extract_all(line, '(?:^|;)("(?:[^"]|"")*"|[^;]*)', 1),
                        lambda x: NULLIF(CASE WHEN x LIKE '"%"' AND length(x) >= 2
                                         THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                         ELSE x END, '')) AS f
  FROM l WHERE line_no <> 1 AND line <> ''
), typed AS (
  SELECT source_file, line_no, line, len(f) AS n,
         CASE WHEN regexp_matches(trim(f[7], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[7], ' ') AS INTEGER) END AS cards,
         CASE WHEN regexp_matches(trim(f[8], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[8], ' ') AS INTEGER) END AS interest,
         CASE WHEN regexp_matches(replace(trim(f[15], ' '), ',', '.'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN CAST(replace(trim(f[15], ' '), ',', '.') AS DOUBLE) END AS debt
  FROM t
)
SELECT source_file, line_no, line,
       CASE WHEN n < 15 THEN 'short_row' WHEN cards IS NULL THEN 'bad_cards'
            WHEN interest IS NULL THEN 'bad_interest' ELSE 'bad_debt' END AS reason
FROM typed
WHERE n < 15 OR cards IS NULL OR interest IS NULL OR debt IS NULL
