SELECT borrower_id,
       arg_max(full_name, (source_file, line_no)) AS full_name,
       count(*) AS lines
FROM borrower_names
WHERE borrower_id IS NOT NULL
GROUP BY borrower_id
