WITH RECURSIVE cells AS (
    SELECT office, district, bank_date, sum(amount)::DOUBLE AS amount
    FROM usable
    WHERE amount > 0 AND isodow(bank_date) <= 5
    GROUP BY ALL
),
fit AS (
    SELECT *, 0 AS step, NULL::DOUBLE AS office_factor, 1::DOUBLE AS day_factor FROM cells
    UNION ALL
    SELECT *, sum(amount) OVER (PARTITION BY bank_date) / sum(office_factor) OVER (PARTITION BY bank_date)
    FROM (
        SELECT office, district, bank_date, amount, step + 1,
            sum(amount) OVER (PARTITION BY office) / sum(day_factor) OVER (PARTITION BY office) AS office_factor
        FROM fit
        WHERE step < 10
    )
),
sizes AS (SELECT DISTINCT office, district, office_factor FROM fit WHERE step = 10)
SELECT office, bank_date, district, office_factor * day_factor AS estimate
FROM (
    SELECT *, unnest((SELECT list(s) FROM sizes s), recursive := true)
    FROM (SELECT DISTINCT bank_date, day_factor FROM fit WHERE step = 10)
)
ANTI JOIN cells USING (office, bank_date)
