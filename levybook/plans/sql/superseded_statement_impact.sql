SELECT bank_date, office, line_code, district, count(DISTINCT file_id) AS files, sum(value) AS excess
FROM inbox_matches
WHERE file_id NOT IN (
    SELECT last(file_id ORDER BY received_at, file_name) FROM accepted GROUP BY folder, bank_date, office, budget, scope
)
GROUP BY ALL
