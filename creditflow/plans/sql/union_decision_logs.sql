SELECT 'parquet' AS source, CAST(NULL AS BIGINT) AS entry_id, log_file, proc_time, ID,
       CAST(Outstanding_Debt AS DOUBLE) AS Outstanding_Debt, Credit_Mix, Num_Credit_Card,
       CAST(Interest_Rate AS DOUBLE) AS Interest_Rate,
       Decision[1] AS credit_class,
       CASE WHEN Decision[1] IN ('Good', 'Standard') THEN TRY_CAST(Decision[2] AS DOUBLE) END AS offered_rate,
       CASE WHEN Decision[1] = 'Poor' THEN Decision[2] END AS reason
FROM decision_log
UNION ALL
SELECT 'sql', entry_id, NULL, proc_time, ID, Outstanding_Debt, Credit_Mix, Num_Credit_Card, Interest_Rate,
       CASE WHEN strpos(Decision, ',') > 0 THEN substr(Decision, 1, strpos(Decision, ',') - 1) ELSE Decision END,
       CASE WHEN strpos(Decision, ',') > 0 AND substr(Decision, 1, strpos(Decision, ',') - 1) IN ('Good', 'Standard')
            THEN TRY_CAST(ltrim(substr(Decision, strpos(Decision, ',') + 1), ' ') AS DOUBLE) END,
       CASE WHEN strpos(Decision, ',') > 0 AND substr(Decision, 1, strpos(Decision, ',') - 1) = 'Poor'
            THEN ltrim(substr(Decision, strpos(Decision, ',') + 1), ' ') END
FROM decision_entries
