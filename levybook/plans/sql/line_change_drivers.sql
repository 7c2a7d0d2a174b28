WITH pairs AS (SELECT month, line_code, office, code, sum(value) AS value FROM matches GROUP BY ALL),
earlier AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM pairs),
moves AS (
    SELECT month, line_code, office, code, coalesce(p.value, 0) AS value, coalesce(e.value, 0) AS prior_value
    FROM pairs p FULL JOIN earlier e USING (month, line_code, office, code)
    WHERE month IN (SELECT month FROM ledger_days) AND month - INTERVAL 1 MONTH IN (SELECT month FROM ledger_days)
)
SELECT month, line_code,
    row_number() OVER (
        PARTITION BY month, line_code ORDER BY abs(value - prior_value) DESC, office, code
    )::INT AS place,
    office, code, value, prior_value, value - prior_value AS difference
FROM moves
WHERE value <> prior_value
QUALIFY place <= 5
