SELECT bank_date, line_code, district, sum(value) AS value
FROM (SELECT DISTINCT * FROM matches)
GROUP BY ALL
