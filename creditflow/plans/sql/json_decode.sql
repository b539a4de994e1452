WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS txt FROM loan_messages
), j AS (
  SELECT "partition", "offset", txt,
         CASE WHEN txt <> '' AND json_valid(txt) THEN
              CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS obj
  FROM r
), f AS (
  SELECT "partition", "offset", txt, obj,
         json_type(obj, '$.ID') AS t_id, json_type(obj, '$.Outstanding_Debt') AS t_debt,
         json_type(obj, '$.Credit_Mix') AS t_mix, json_type(obj, '$.Num_Credit_Card') AS t_cards,
         json_type(obj, '$.Interest_Rate') AS t_rate
  FROM j
), v AS (
  SELECT *,
    CASE WHEN t_cards IN ('UBIGINT', 'BIGINT')
              AND json_extract(obj, '$.Num_Credit_Card')::HUGEINT BETWEEN -2147483648 AND 2147483647
         THEN json_extract(obj, '$.Num_Credit_Card')::INTEGER END AS cards,
    CASE WHEN t_rate IN ('UBIGINT', 'BIGINT')
              AND json_extract(obj, '$.Interest_Rate')::HUGEINT BETWEEN -2147483648 AND 2147483647
         THEN json_extract(obj, '$.Interest_Rate')::INTEGER END AS rate,
    CASE WHEN t_debt IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract(obj, '$.Outstanding_Debt')::DOUBLE AS FLOAT) END AS debt
  FROM f
)
SELECT "partition", "offset",
  CASE WHEN t_id = 'VARCHAR' THEN json_extract_string(obj, '$.ID')
       WHEN t_id IS NULL OR t_id = 'NULL' THEN NULL
       ELSE json_extract(obj, '$.ID')::VARCHAR END AS ID,
  debt AS Outstanding_Debt,
  CASE WHEN t_mix = 'VARCHAR' THEN json_extract_string(obj, '$.Credit_Mix')
       WHEN t_mix IS NULL OR t_mix = 'NULL' THEN NULL
       ELSE json_extract(obj, '$.Credit_Mix')::VARCHAR END AS Credit_Mix,
  cards AS Num_Credit_Card,
  rate AS Interest_Rate,
  coalesce(txt <> '' AND (obj IS NULL
    OR (t_debt IS NOT NULL AND t_debt <> 'NULL' AND debt IS NULL)
    OR (t_cards IS NOT NULL AND t_cards <> 'NULL' AND cards IS NULL)
    OR (t_rate IS NOT NULL AND t_rate <> 'NULL' AND rate IS NULL)), false) AS corrupt
FROM v
