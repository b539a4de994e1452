WITH u AS (
  SELECT proc_time, Decision[1] AS credit_class, TRY_CAST(Decision[2] AS DOUBLE) AS stored_rate
  FROM decision_log
  WHERE Decision[1] IN ('Good', 'Standard')
), p AS (
  SELECT u.*, (
    SELECT arg_max(policy_code, (valid_from, policy_code)) FROM rate_policies r
    WHERE r.valid_from <= u.proc_time AND (r.valid_to IS NULL OR u.proc_time < r.valid_to)
  ) AS policy_code
  FROM u
)
SELECT p.policy_code, credit_class, stored_rate, count(*) AS rows,
       any_value(CASE WHEN credit_class = 'Good' THEN coalesce(r.rate_good, 0.05)
                      ELSE coalesce(r.rate_standard, 0.075) END) AS policy_rate,
       any_value(CASE WHEN stored_rate IS NULL THEN NULL
                      ELSE stored_rate = CASE WHEN credit_class = 'Good' THEN coalesce(r.rate_good, 0.05)
                                              ELSE coalesce(r.rate_standard, 0.075) END END) AS matches
FROM p LEFT JOIN rate_policies r ON r.policy_code = p.policy_code
GROUP BY p.policy_code, credit_class, stored_rate
