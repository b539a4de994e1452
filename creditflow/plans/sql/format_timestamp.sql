SELECT entry_id,
       strftime(timezone('UTC', proc_time), '%Y-%m-%d %H:%M:%S') AS time_text,
       timezone('UTC', CAST(strftime(timezone('UTC', proc_time), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)) AS parsed_back
FROM decision_entries
