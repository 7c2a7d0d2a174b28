SELECT 'history' AS source, statement_id, record_no, bank_date, office, district, budget, section,
    code[1:4] AS chapter, code[5:6] AS paragraph, code[7:8] AS article, amount
FROM ledger_records LEFT JOIN offices USING (office)
UNION ALL
SELECT 'inbox', file_id, record_no, bank_date, office, district, budget, section, chapter, paragraph, article, amount
FROM loaded
