SELECT bank_date, line_code, district, coalesce(sum(value) FILTER (NOT late), 0) AS first_value,
    sum(value) AS final_value, final_value - first_value AS revision, max(received_at) AS settled_at
FROM (SELECT *, received_at >= bank_date + 1 + TIME '12:00:00' AS late FROM matches)
GROUP BY bank_date, line_code, district
HAVING bool_or(late)
