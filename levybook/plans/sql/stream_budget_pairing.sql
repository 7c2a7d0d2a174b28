SELECT bank_date, office,
    min(received_at) FILTER (budget = 0) AS state_at, min(received_at) FILTER (budget = 1) AS local_at,
    CASE WHEN local_at IS NULL THEN 'state_only' WHEN state_at IS NULL THEN 'local_only'
        WHEN greatest(state_at, local_at) < bank_date + 1 + TIME '12:00:00' THEN 'on_time' ELSE 'late' END AS status
FROM accepted
WHERE budget IN (0, 1)
GROUP BY bank_date, office
