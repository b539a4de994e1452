SELECT proc_time, ID, Outstanding_Debt, Credit_Mix, Num_Credit_Card, Interest_Rate, Decision
FROM decision_log
