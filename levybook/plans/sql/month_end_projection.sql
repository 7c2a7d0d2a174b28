WITH months AS (
    SELECT line_code, district, month,
        sum(if(day(bank_date) <= 15, value, 0))::DOUBLE / 100 AS x, sum(value)::DOUBLE / 100 AS y
    FROM matches
    GROUP BY ALL
),
fitted AS (
    SELECT line_code, district, count(*)::INT AS months, sum(x * y) / sum(x * x) AS factor
    FROM months
    WHERE month < DATE '2024-09-01' AND x <> 0
    GROUP BY ALL
)
SELECT f.*, coalesce(x, 0) AS first_half, factor * first_half AS projected, coalesce(y, 0) AS actual
FROM fitted f LEFT JOIN (SELECT * FROM months WHERE month = DATE '2024-09-01') USING (line_code, district)
