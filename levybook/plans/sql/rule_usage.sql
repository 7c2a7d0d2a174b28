SELECT entry_no, clause_no, c.line_code, count(m.amount) AS records, count(DISTINCT m.district) AS districts,
    coalesce(sum(m.value), 0) AS value, min(bank_date) AS first_date, max(bank_date) AS last_date,
    ((SELECT max(bank_date) FROM usable) - max(bank_date))::INT AS idle_days
FROM clauses c LEFT JOIN matches m USING (entry_no, clause_no)
GROUP BY entry_no, clause_no, c.line_code
