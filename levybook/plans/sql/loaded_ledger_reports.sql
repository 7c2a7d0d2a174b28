WITH periods AS (
    SELECT bank_date, period, date_trunc(period, bank_date)::DATE AS period_start
    FROM (SELECT DISTINCT bank_date, unnest(['day', 'month']) AS period FROM accepted WHERE records > 0)
)
SELECT period, period_start, block, row_no, name, style,
    round_even(c.d83, -2)::BIGINT // 100 AS d83,
    round_even(c.d87, -2)::BIGINT // 100 AS d87,
    round_even(c.d83 + c.d87, -2)::BIGINT // 100 AS d83_87,
    round_even(c.d18, -2)::BIGINT // 100 AS d18,
    round_even(c.d83 + c.d87 + c.d18, -2)::BIGINT // 100 AS total,
    statements, as_of
FROM (
    SELECT period, period_start, block, row_no, name, style, sum(d83) AS d83, sum(d87) AS d87, sum(d18) AS d18
    FROM inbox_cells JOIN periods USING (bank_date)
    GROUP BY ALL
) c
JOIN (
    SELECT period, period_start, count(*) AS statements, max(received_at) AS as_of
    FROM accepted JOIN periods USING (bank_date)
    WHERE records > 0
    GROUP BY ALL
) USING (period, period_start)
