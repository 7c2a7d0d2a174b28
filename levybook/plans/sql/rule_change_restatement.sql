WITH proposed AS (
    SELECT month, line_code, u.district, sum(amount::DECIMAL(19, 0) * coalesce(c.coef, 1)) AS value
    FROM usable u JOIN (SELECT line_code, unnest(clauses) AS c FROM draft_rules WHERE line_code IS NOT NULL)
        ON c.budget = u.budget AND c.chapter = u.chapter
        AND (c.section IS NULL OR c.section = u.section) AND (c.paragraph IS NULL OR c.paragraph = u.paragraph)
        AND (c.article IS NULL OR c.article = u.article) AND (c.district IS NULL OR c.district = u.district)
    GROUP BY ALL
)
SELECT month, line_code, district, coalesce(m.value, 0) AS old_value, coalesce(p.value, 0) AS new_value,
    new_value - old_value AS difference
FROM monthly m FULL JOIN proposed p USING (month, line_code, district)
WHERE difference <> 0
