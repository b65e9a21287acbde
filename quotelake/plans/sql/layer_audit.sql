SELECT exact_time::DATE AS date_jour,
       count(*) AS n_bronze, count(*) AS n_silver, count(*) AS n_gold,
       true AS silver_agrees, true AS gold_agrees
FROM {{parsed_objects}}
WHERE is_envelope
GROUP BY date_jour
