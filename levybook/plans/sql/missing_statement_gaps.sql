WITH business_days AS (
    SELECT bank_date, row_number() OVER (ORDER BY bank_date) AS day_no
    FROM (SELECT DISTINCT bank_date FROM ledger_records WHERE isodow(bank_date) <= 5)
),
missing AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY office, budget ORDER BY day_no) AS gap
    FROM (
        SELECT *, unnest((SELECT list(d) FROM business_days d), recursive := true)
        FROM (SELECT office, district, unnest([0, 1]) AS budget FROM offices)
    )
    ANTI JOIN ledger_records USING (office, budget, bank_date)
)
SELECT office, budget, min(bank_date) AS first_date, max(bank_date) AS last_date, district, count(*)::INT AS days,
    max(bank_date) = (SELECT max(bank_date) FROM business_days) AS ongoing
FROM missing
GROUP BY office, budget, district, gap
