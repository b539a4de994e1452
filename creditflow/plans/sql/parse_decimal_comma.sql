WITH lines AS (
  SELECT source_file, line_no, regexp_replace(line, '\r$', '') AS line
  FROM application_lines
), data AS (
  SELECT * FROM lines WHERE line_no <> 1 AND line <> ''
), f AS (
  SELECT source_file, line_no,
         NULLIF(regexp_extract(line, '^(?:(?:"(?:[^"]|"")*"|[^;]*);){14}("(?:[^"]|"")*"|[^;]*)', 1), '') AS raw
  FROM data
)
SELECT source_file, line_no,
       CASE WHEN raw LIKE '"%' THEN replace(substr(raw, 2, length(raw) - 2), '""', '"') ELSE raw END AS raw,
       CASE WHEN regexp_matches(replace(trim(CASE WHEN raw LIKE '"%' THEN replace(substr(raw, 2, length(raw) - 2), '""', '"') ELSE raw END, ' '), ',', '.'),
                                '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN CAST(replace(trim(CASE WHEN raw LIKE '"%' THEN replace(substr(raw, 2, length(raw) - 2), '""', '"') ELSE raw END, ' '), ',', '.') AS DOUBLE) END AS value
FROM f
