SELECT file_id, office, bank_date, status,
    CASE WHEN status = 'accepted' THEN records END AS records,
    CASE WHEN status = 'accepted' THEN amount END AS amount
FROM verdicts
WHERE selected
