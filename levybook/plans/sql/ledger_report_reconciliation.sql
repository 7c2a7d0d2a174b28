WITH reach AS (
    SELECT statement_id, record_no, sum(weight) FILTER (block = 'main') AS main_weight, true AS is_matched
    FROM (SELECT DISTINCT * FROM matches) LEFT JOIN lines USING (line_code)
    GROUP BY statement_id, record_no
),
sorted AS (
    SELECT bank_date, amount, main_weight, CASE
        WHEN district IS NULL THEN 'unknown_office' WHEN district NOT IN (83, 87, 18) THEN 'other_district'
        WHEN is_matched IS NULL THEN 'unmatched' WHEN main_weight IS NULL THEN 'outside_main'
        ELSE 'in_main' END AS bucket
    FROM ledger_records LEFT JOIN offices USING (office) LEFT JOIN reach USING (statement_id, record_no)
    WHERE bank_date IS NOT NULL AND amount IS NOT NULL
)
SELECT bank_date, sum(amount)::BIGINT AS ledger_amount,
    sum(if(bucket = 'unknown_office', amount, 0))::BIGINT AS unknown_office,
    sum(if(bucket = 'other_district', amount, 0))::BIGINT AS other_district,
    sum(if(bucket = 'unmatched', amount, 0))::BIGINT AS unmatched,
    sum(if(bucket = 'outside_main', amount, 0))::BIGINT AS outside_main,
    sum(if(bucket = 'in_main', amount, 0))::BIGINT AS in_main,
    sum(if(bucket = 'in_main', amount * main_weight, 0)) AS reported,
    reported - in_main AS weighting
FROM sorted
GROUP BY bank_date
