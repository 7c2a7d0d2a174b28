SELECT bank_date, district, subtotal_id, name, coalesce(sum(value), 0) AS value
FROM (
    SELECT *, unnest((SELECT list(subtotal_id) FROM report_subtotals)) AS subtotal_id
    FROM (SELECT DISTINCT bank_date, district FROM usable)
)
JOIN report_subtotals USING (subtotal_id)
LEFT JOIN subtotal_lines USING (subtotal_id)
LEFT JOIN daily USING (bank_date, district, line_code)
GROUP BY ALL
