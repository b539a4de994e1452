SELECT topic, "partition", "offset", count(*) AS copies, min("timestamp") AS proc_time
FROM loan_messages
GROUP BY topic, "partition", "offset"
HAVING count(*) >= 2
