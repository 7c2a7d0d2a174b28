SELECT *, running_amount // step - (running_amount - amount) // step AS hits
FROM (
    SELECT statement_id, record_no, district, bank_date, amount,
        sum(amount) OVER (PARTITION BY district ORDER BY bank_date, statement_id, record_no)::BIGINT AS running_amount,
        greatest(sum(amount) OVER (PARTITION BY district) // 200, 1)::BIGINT AS step
    FROM (SELECT DISTINCT * FROM usable WHERE amount > 0)
)
WHERE hits > 0
