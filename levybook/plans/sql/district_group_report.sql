SELECT bank_date, group_name, line_code, coalesce(sum(t.value), 0) AS value,
    round_even(coalesce(sum(t.value), 0), -2)::BIGINT // 100 AS units
FROM (SELECT *, unnest((SELECT list(group_name) FROM district_groups)) AS group_name FROM history_line_cells)
LEFT JOIN (SELECT DISTINCT group_name, unnest(districts) AS district FROM district_groups) USING (group_name)
LEFT JOIN daily t USING (bank_date, district, line_code)
GROUP BY ALL
