SELECT proc_time, ID, log_file,
       Decision[1] AS credit_class,
       CASE WHEN Decision[1] IN ('Good', 'Standard') THEN TRY_CAST(Decision[2] AS DOUBLE) END AS offered_rate,
       CASE WHEN Decision[1] = 'Poor' THEN Decision[2] END AS reason
FROM decision_log
