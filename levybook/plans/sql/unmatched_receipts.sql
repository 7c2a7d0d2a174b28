SELECT district, budget, section, code, count(*) AS records, sum(amount)::BIGINT AS amount,
    min(bank_date) AS first_date, max(bank_date) AS last_date
FROM unmatched
GROUP BY ALL
