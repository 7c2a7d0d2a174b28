SELECT bank_date, line_code, district, sum(value) AS value, min(batch) AS first_batch, max(batch) AS last_batch
FROM (
    SELECT *, CASE WHEN received_at < '2024-07-01' THEN 1 WHEN received_at < '2024-08-01' THEN 2
        WHEN received_at < '2024-09-01' THEN 3 ELSE 4 END AS batch
    FROM matches
)
GROUP BY ALL
