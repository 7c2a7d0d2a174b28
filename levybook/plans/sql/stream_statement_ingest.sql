SELECT bank_date, office, budget, count(DISTINCT file_id) AS files, count(*) AS records, sum(amount)::BIGINT AS amount
FROM loaded
GROUP BY ALL
