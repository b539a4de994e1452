SELECT CAST(timezone('UTC', proc_time) AS DATE) AS day,
       CASE WHEN strpos(Decision, ',') > 0 THEN substr(Decision, 1, strpos(Decision, ',') - 1)
            ELSE Decision END AS credit_class,
       count(*) AS decisions,
       count(DISTINCT ID) AS borrowers
FROM decision_entries
GROUP BY ALL
