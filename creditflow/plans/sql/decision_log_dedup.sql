SELECT proc_time, ID, Outstanding_Debt, Credit_Mix, Num_Credit_Card, Interest_Rate, Decision,
       count(*) AS copies
FROM decision_log
GROUP BY proc_time, ID, Outstanding_Debt, Credit_Mix, Num_Credit_Card, Interest_Rate, Decision
