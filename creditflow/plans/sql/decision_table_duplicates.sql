SELECT min(entry_id) AS kept_entry_id,
       list_sort(list(entry_id))[2:] AS duplicate_ids,
       count(*) AS copies
FROM decision_entries
GROUP BY proc_time, ID, Outstanding_Debt, Credit_Mix, Num_Credit_Card, Interest_Rate, Decision
HAVING count(*) >= 2
