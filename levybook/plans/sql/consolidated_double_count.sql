WITH state_files AS (SELECT * FROM accepted WHERE budget = 0 AND consolidated),
surplus AS (
    SELECT file_id
    FROM state_files SEMI JOIN (SELECT * FROM state_files WHERE scope = '0') USING (folder, bank_date, office)
    WHERE scope <> '0'
)
SELECT bank_date, office, line_code, district, count(DISTINCT file_id) AS files, sum(value) AS excess
FROM inbox_matches JOIN surplus USING (file_id)
GROUP BY ALL
