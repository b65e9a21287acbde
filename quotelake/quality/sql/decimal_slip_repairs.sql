SELECT * EXCLUDE (mad),
       round(log10(price / median_price))::INT AS places,
       price / pow(10, places) AS repaired_price
FROM {{price_outliers}}
WHERE places <> 0 AND abs((repaired_price - median_price) / median_price * 100) <= 10
