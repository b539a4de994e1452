WITH per_id AS (
  SELECT source_file, borrower_id, count(*) AS n,
         count(DISTINCT full_name) + max(CASE WHEN full_name IS NULL THEN 1 ELSE 0 END) AS names
  FROM borrower_names WHERE borrower_id IS NOT NULL
  GROUP BY source_file, borrower_id
), ids AS (
  SELECT source_file, count(*) AS distinct_ids,
         count(*) FILTER (WHERE n >= 2) AS repeated_ids,
         count(*) FILTER (WHERE names >= 2) AS changed_names
  FROM per_id GROUP BY source_file
), lines AS (
  SELECT source_file, count(*) AS lines,
         count(*) FILTER (WHERE borrower_id IS NULL) AS null_ids,
         count(*) FILTER (WHERE full_name IS NULL) AS null_names,
         count(*) FILTER (WHERE full_name <> nfc_normalize(full_name)) AS non_nfc,
         count(*) FILTER (WHERE regexp_matches(full_name, '^ | $|  ')) AS padded
  FROM borrower_names GROUP BY source_file
)
SELECT l.source_file, lines, null_ids, null_names, coalesce(distinct_ids, 0) AS distinct_ids,
       coalesce(repeated_ids, 0) AS repeated_ids, coalesce(changed_names, 0) AS changed_names, non_nfc, padded
FROM lines l LEFT JOIN ids i ON i.source_file = l.source_file
