SELECT folder, bank_date, office, budget, scope, count(*) AS versions,
    last(file_id ORDER BY received_at, file_name) AS file_id,
    last(records ORDER BY received_at, file_name) AS records,
    last(amount ORDER BY received_at, file_name) AS amount,
    last(amount ORDER BY received_at, file_name) - first(amount ORDER BY received_at, file_name) AS correction
FROM accepted
GROUP BY ALL
