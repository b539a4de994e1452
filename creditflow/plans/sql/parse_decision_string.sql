WITH s AS (
  SELECT entry_id, Decision,
         strpos(Decision, ',') AS pos
  FROM decision_entries
), p AS (
  SELECT entry_id,
         CASE WHEN pos > 0 THEN substr(Decision, 1, pos - 1) ELSE Decision END AS credit_class,
         CASE WHEN pos > 0 THEN ltrim(substr(Decision, pos + 1), ' ') END AS second,
         CASE WHEN pos > 0 THEN substr(Decision, pos + 1, 1) = ' ' END AS spaced
  FROM s
)
SELECT entry_id, credit_class,
       CASE WHEN credit_class IN ('Good', 'Standard') THEN TRY_CAST(second AS DOUBLE) END AS offered_rate,
       CASE WHEN credit_class = 'Poor' THEN second END AS reason,
       spaced
FROM p
