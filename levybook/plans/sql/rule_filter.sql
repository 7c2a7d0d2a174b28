SELECT statement_id, record_no, bank_date, office, district, section, code, amount
FROM usable
WHERE budget = 0 AND chapter = '4130' AND paragraph = '07'
