SELECT bank_date, line_code, district, sum(value) AS value,
    if(bank_date IN (SELECT bank_date FROM accepted WHERE received_at >= TIMESTAMP '2024-11-15 08:00:00'), 2, 1)
        AS run_no
FROM inbox_matches
GROUP BY bank_date, line_code, district
