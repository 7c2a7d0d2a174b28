SELECT r.statement_id, r.record_no, r.bank_date, r.office, r.amount,
    c.statement_id AS receipt_statement_id, c.record_no AS receipt_record_no,
    (r.bank_date - c.bank_date)::INT AS days_between
FROM (SELECT DISTINCT * FROM usable WHERE amount < 0) r
LEFT JOIN (
    SELECT DISTINCT ON (office, budget, code, amount, bank_date) * FROM usable ORDER BY statement_id, record_no
) c ON c.office = r.office AND c.budget = r.budget AND c.code = r.code AND c.amount = -r.amount
    AND r.bank_date - c.bank_date BETWEEN 0 AND 30
QUALIFY row_number() OVER (PARTITION BY r.statement_id, r.record_no ORDER BY c.bank_date DESC) = 1
