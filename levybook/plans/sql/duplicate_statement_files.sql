SELECT file_id,
    first_value(file_id) OVER (
        PARTITION BY bank_date, office, budget, content ORDER BY received_at, file_id
    ) AS original_id,
    bank_date, office, budget, records, amount
FROM accepted JOIN headers USING (file_id)
QUALIFY original_id <> file_id
