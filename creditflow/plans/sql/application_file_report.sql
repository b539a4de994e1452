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
  SELECT source_file, line, len(f) AS n,
         CASE WHEN regexp_matches(trim(f[7], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[7], ' ') AS INTEGER) END AS cards,
         CASE WHEN regexp_matches(trim(f[8], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[8], ' ') AS INTEGER) END AS interest,
         CASE WHEN regexp_matches(replace(trim(f[15], ' '), ',', '.'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN CAST(replace(trim(f[15], ' '), ',', '.') AS DOUBLE) END AS debt
  FROM t
), outcome AS (
  SELECT source_file, count(*) AS data_lines,
         count(*) FILTER (WHERE n >= 15 AND cards IS NOT NULL AND interest IS NOT NULL AND debt IS NOT NULL) AS published,
         count(*) FILTER (WHERE n < 15) AS short_row,
         count(*) FILTER (WHERE n >= 15 AND cards IS NULL) AS bad_cards,
         count(*) FILTER (WHERE n >= 15 AND cards IS NOT NULL AND interest IS NULL) AS bad_interest,
         count(*) FILTER (WHERE n >= 15 AND cards IS NOT NULL AND interest IS NOT NULL AND debt IS NULL) AS bad_debt
  FROM typed GROUP BY source_file
), repeats AS (
  SELECT source_file, sum(k - 1) AS repeated_lines
  FROM (SELECT source_file, line, count(*) AS k FROM typed GROUP BY source_file, line) g
  GROUP BY source_file
), totals AS (
  SELECT source_file, count(*) AS total_lines,
         count(*) FILTER (WHERE line_no <> 1 AND line = '') AS empty_lines
  FROM l GROUP BY source_file
)
SELECT t.source_file, total_lines, empty_lines, coalesce(data_lines, 0) AS data_lines,
       coalesce(published, 0) AS published, coalesce(short_row, 0) AS short_row,
       coalesce(bad_cards, 0) AS bad_cards, coalesce(bad_interest, 0) AS bad_interest,
       coalesce(bad_debt, 0) AS bad_debt, coalesce(repeated_lines, 0) AS repeated_lines
FROM totals t LEFT JOIN outcome o ON o.source_file = t.source_file
LEFT JOIN repeats r ON r.source_file = t.source_file
