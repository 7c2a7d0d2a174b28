WITH latest AS (
    SELECT * FROM verdicts
    WHERE kind = '0' AND scope IN ('0', '1') AND status = 'accepted'
    QUALIFY row_number() OVER (
        PARTITION BY folder, bank_date, office, budget, scope ORDER BY received_at DESC, file_name DESC
    ) = 1
),
differences AS (
    SELECT folder, bank_date, office, budget, section, code
    FROM latest JOIN whole_records r USING (file_id)
    GROUP BY ALL
    HAVING sum(CASE scope WHEN '0' THEN r.amount ELSE -r.amount END) <> 0
)
SELECT folder, bank_date, office, budget, c.amount AS consolidated_amount, t.amount AS territorial_amount,
    count(d.code) AS differing
FROM latest c
JOIN latest t USING (folder, bank_date, office, budget)
LEFT JOIN differences d USING (folder, bank_date, office, budget)
WHERE c.scope = '0' AND t.scope = '1'
GROUP BY ALL
