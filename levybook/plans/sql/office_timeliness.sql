SELECT office, date_trunc('month', bank_date)::DATE AS month, count(*) AS statements,
    count(*) FILTER (delay >= 2) AS late, quantile_disc(delay, 0.5) AS median_delay, max(delay) AS max_delay
FROM deliveries
GROUP BY ALL
