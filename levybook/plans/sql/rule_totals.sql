SELECT bank_date, entry_no, clause_no, district, line_code,
    count(*) AS records, sum(amount)::BIGINT AS amount, sum(value) AS value
FROM matches
GROUP BY ALL
