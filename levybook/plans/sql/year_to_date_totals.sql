SELECT *,
    sum(value) OVER (PARTITION BY line_code, district, last_day(bank_date) ORDER BY bank_date) AS month_to_date,
    sum(value) OVER (PARTITION BY line_code, district, year(bank_date) ORDER BY bank_date) AS year_to_date,
    sum(value) OVER (
        PARTITION BY line_code, district ORDER BY bank_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
    ) AS last_30_days
FROM daily
