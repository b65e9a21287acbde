-- Log returns between the closes of consecutive days.
SELECT asset, date_jour, ln(close_price / previous_close) AS log_return
FROM {{daily_closes}}
WHERE previous_close IS NOT NULL
