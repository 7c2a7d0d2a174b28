SELECT bank_date, district, row_no, name, coalesce(sum(t.value), 0) AS value,
    round_even(coalesce(sum(t.value), 0), -2)::BIGINT // 100 AS units
FROM (
    SELECT *, unnest((SELECT list(r) FROM row_lines r WHERE block = 'main'), recursive := true)
    FROM (SELECT *, unnest((SELECT list(DISTINCT district) FROM offices)) AS district FROM ledger_days)
)
LEFT JOIN daily t USING (bank_date, district, line_code)
GROUP BY ALL
