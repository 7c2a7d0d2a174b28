WITH pairs AS (
    SELECT file_id, bank_date, office, lag(file_id) OVER (
        PARTITION BY folder, bank_date, office, budget, scope ORDER BY received_at, file_name
    ) AS previous_id
    FROM accepted
    QUALIFY previous_id IS NOT NULL
),
sums AS (SELECT file_id AS id, section, code, sum(amount)::BIGINT AS amount FROM whole_records GROUP BY ALL),
earlier AS (SELECT file_id, section, code, amount AS old_amount FROM pairs JOIN sums ON id = previous_id),
later AS (SELECT file_id, section, code, amount AS new_amount FROM pairs JOIN sums ON id = file_id)
SELECT file_id, section, code, previous_id, bank_date, office,
    CASE WHEN old_amount IS NULL THEN 'added' WHEN new_amount IS NULL THEN 'removed' ELSE 'changed' END AS change,
    old_amount, new_amount
FROM earlier FULL JOIN later USING (file_id, section, code) JOIN pairs USING (file_id)
WHERE old_amount IS DISTINCT FROM new_amount
