SELECT statement_id, record_no, bank_date, district, entry_no, clause_no, line_code, amount,
    value::DECIMAL(38, 6) AS value
FROM matches
