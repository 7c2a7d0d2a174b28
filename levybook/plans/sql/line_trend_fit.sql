SELECT line_code, district, count(*) AS days,
    if(min(y) = max(y), 0, covar_pop(y, x) / var_pop(x)) AS slope, avg(y) - slope * avg(x) AS intercept,
    if(min(y) = max(y), NULL, corr(y, x) ** 2) AS r2
FROM (SELECT *, bank_date - DATE '2023-01-01' AS x, value::DOUBLE / 100 AS y FROM daily)
GROUP BY line_code, district
HAVING days >= 3
