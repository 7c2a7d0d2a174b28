WITH RECURSIVE linked AS (
    SELECT DISTINCT a.line_code, b.line_code AS other
    FROM matches a JOIN matches b USING (statement_id, record_no)
    WHERE a.line_code <> b.line_code
),
reachable AS (
    SELECT line_code, line_code AS other FROM tax_rules
    UNION
    SELECT r.line_code, l.other FROM reachable r JOIN linked l ON l.line_code = r.other
)
SELECT line_code, min(other) AS group_code, count(*)::INT AS group_size,
    (SELECT count(*) FROM linked l WHERE l.line_code = r.line_code)::INT AS links
FROM reachable r
GROUP BY line_code
