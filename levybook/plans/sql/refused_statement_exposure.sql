SELECT bank_date, office, line_code, v.district, count(DISTINCT file_id) AS files,
    sum(r.amount::DECIMAL(19, 0) * weight) AS withheld
FROM verdicts v
JOIN whole_records r USING (file_id)
JOIN clauses c ON c.budget = v.budget AND c.chapter = code[1:4]
    AND (c.section IS NULL OR c.section = r.section) AND (c.paragraph IS NULL OR c.paragraph = code[5:6])
    AND (c.article IS NULL OR c.article = code[7:8]) AND (c.district IS NULL OR c.district = v.district)
WHERE selected AND status IN ('truncated', 'bad_amount') AND r.amount IS NOT NULL
GROUP BY ALL
