SELECT a.entry_no AS entry_a, a.clause_no AS clause_a, b.entry_no AS entry_b, b.clause_no AS clause_b,
    a.line_code AS line_a, b.line_code AS line_b, a.line_code = b.line_code AS same_line,
    count(*) AS records, sum(a.amount)::BIGINT AS amount
FROM matches a JOIN (SELECT DISTINCT * FROM matches) b USING (statement_id, record_no)
WHERE (a.entry_no, a.clause_no) < (b.entry_no, b.clause_no)
GROUP BY ALL
