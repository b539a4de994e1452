WITH l AS (
  SELECT source_file, line_no, regexp_replace(line, '\r$', '') AS line FROM application_lines
), t AS (
  SELECT source_file, line_no,
         list_transform(regexp_extract_all(line, '(?:^|;)("(?:[^"]|"")*"|[^;]*)', 1),
                        lambda x: NULLIF(CASE WHEN x LIKE '"%"' AND length(x) >= 2
                                         THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                         ELSE x END, '')) AS f
  FROM l WHERE line_no <> 1 AND line <> ''
)
SELECT source_file, line_no, f[1] AS f0, f[2] AS f1, f[3] AS f2, f[4] AS f3, f[5] AS f4, f[6] AS f5,
       f[7] AS f6, f[8] AS f7, f[9] AS f8, f[10] AS f9, f[11] AS f10, f[12] AS f11, f[13] AS f12,
       f[14] AS f13, f[15] AS f14, f[16] AS f15, f[17] AS f16, f[18] AS f17
FROM t
