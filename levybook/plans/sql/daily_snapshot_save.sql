WITH saved AS (
    SELECT bank_date, 'ledger' AS table_name, amount::DECIMAL(38, 6) AS value FROM loaded
    UNION ALL
    SELECT bank_date, 'rule_totals', sum(value) FROM inbox_matches GROUP BY bank_date, entry_no, clause_no, district
    UNION ALL
    SELECT bank_date, 'line_totals', sum(value) FROM inbox_matches GROUP BY bank_date, line_code, district
    UNION ALL
    SELECT bank_date, block || '_pivot', d83 + d87 + d18
    FROM inbox_cells JOIN skeleton USING (block, row_no) WHERE line_code IS NOT NULL
)
SELECT bank_date, table_name, count(value) AS row_count, coalesce(sum(value), 0) AS value_sum
FROM (
    SELECT *, unnest(['ledger', 'rule_totals', 'line_totals', 'main_pivot', 'footer_pivot']) AS table_name
    FROM inbox_days
)
LEFT JOIN saved USING (bank_date, table_name)
GROUP BY ALL
