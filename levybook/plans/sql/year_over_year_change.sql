WITH earlier AS (SELECT * REPLACE ((month + INTERVAL 1 YEAR)::DATE AS month) FROM monthly)
SELECT month, line_code, district, coalesce(m.value, 0) AS value, coalesce(e.value, 0) AS prior_value,
    coalesce(m.value, 0) - prior_value AS difference,
    difference::DOUBLE / nullif(abs(prior_value), 0)::DOUBLE AS growth
FROM monthly m FULL JOIN earlier e USING (month, line_code, district)
WHERE month IN (SELECT month FROM ledger_days) AND month - INTERVAL 1 YEAR IN (SELECT month FROM ledger_days)
