SELECT policy_code,
       CAST(round(rate_good * 100, 6) AS VARCHAR) || '%' AS good_percent,
       CAST(round(rate_standard * 100, 6) AS VARCHAR) || '%' AS standard_percent
FROM rate_policies
