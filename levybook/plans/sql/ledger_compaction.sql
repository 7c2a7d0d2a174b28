SELECT office, CASE
        WHEN copy_no > 1 THEN 'replay' WHEN bank_date IS NULL THEN 'no_date'
        WHEN district IS NULL THEN 'unknown_office' WHEN l.amount IS NULL THEN 'no_amount'
        ELSE 'kept' END AS outcome,
    count(*) AS records, coalesce(sum(l.amount), 0)::BIGINT AS amount
FROM (SELECT *, row_number() OVER (PARTITION BY statement_id, record_no) AS copy_no FROM ledger_records) l
LEFT JOIN offices USING (office)
GROUP BY ALL
