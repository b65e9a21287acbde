SELECT source, (scheduled_at AT TIME ZONE 'UTC')::DATE AS date_jour,
       count(*) AS n_requests,
       count(*) FILTER (status_code = 429) AS n_throttled,
       count(*) FILTER (status_code BETWEEN 500 AND 599) AS n_server_errors,
       count(*) FILTER (status_code IS NULL) AS n_timeouts,
       count(DISTINCT run) AS n_runs,
       count(DISTINCT run) FILTER (status_code = 200)
           - count(DISTINCT run) FILTER (status_code = 200 AND attempt = 1) AS n_recovered,
       n_runs - count(DISTINCT run) FILTER (status_code = 200) AS n_lost,
       (n_runs - n_lost) / n_runs AS success_rate
FROM (SELECT DISTINCT *, (collector_id, scheduled_at) AS run FROM poll_responses)
GROUP BY source, date_jour
