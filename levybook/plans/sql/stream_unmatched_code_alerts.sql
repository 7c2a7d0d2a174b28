SELECT budget, code, min(received_at) AS first_seen, first(office ORDER BY received_at, office) AS first_office,
    count(*) AS records, sum(amount)::BIGINT AS amount
FROM unmatched
WHERE code IS NOT NULL AND amount <> 0
GROUP BY ALL
