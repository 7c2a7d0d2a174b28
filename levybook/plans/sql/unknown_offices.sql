SELECT office, count(*) AS records, count(DISTINCT statement_id) AS statements,
    coalesce(sum(amount), 0)::BIGINT AS amount, min(bank_date) AS first_date, max(bank_date) AS last_date
FROM ledger_records ANTI JOIN offices USING (office)
GROUP BY ALL
