WITH stored AS (
    SELECT bank_date, office, budget, count(*) AS records, coalesce(sum(amount), 0) AS amount
    FROM ledger_records
    WHERE bank_date IS NOT NULL
    GROUP BY ALL
),
incoming AS (
    SELECT bank_date, office, budget, sum(records) AS records, sum(amount) AS amount
    FROM (
        SELECT DISTINCT ON (folder, bank_date, office, budget, scope) *
        FROM accepted
        ORDER BY received_at DESC, file_name DESC
    )
    GROUP BY ALL
)
SELECT bank_date, office, budget,
    CASE WHEN i.records IS NULL THEN 'kept' WHEN s.records IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
    coalesce(i.records, s.records)::BIGINT AS records, coalesce(i.amount, s.amount)::BIGINT AS amount
FROM stored s FULL JOIN incoming i USING (bank_date, office, budget)
WHERE coalesce(i.records, s.records) > 0
