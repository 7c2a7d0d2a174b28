SELECT district, date_trunc('hour', received_at) AS hour_start, count(*) AS records,
    count(*) FILTER (received_at::DATE - bank_date >= 2) AS late_records,
    count(*) FILTER (bank_date IS NULL OR amount IS NULL) AS unreadable,
    coalesce(sum(amount), 0)::BIGINT AS amount
FROM ledger_records JOIN offices USING (office)
GROUP BY ALL
