SELECT month, district, if(amount > 0, 'receipt', 'refund') AS direction,
    row_number() OVER (
        PARTITION BY month, district, amount > 0 ORDER BY abs(amount) DESC, statement_id, record_no
    )::INT AS place,
    statement_id, record_no, bank_date, office, code, amount
FROM (SELECT DISTINCT * FROM usable WHERE amount <> 0)
QUALIFY place <= 10
