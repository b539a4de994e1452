SELECT entry_id, proc_time, ID, Outstanding_Debt, Credit_Mix, Num_Credit_Card, Interest_Rate, Decision
FROM decision_entries
ORDER BY proc_time NULLS FIRST, entry_id
