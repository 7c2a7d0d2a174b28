SELECT month, block, row_no, name, style,
    round_even(c.d83, -2)::BIGINT // 100 AS d83,
    round_even(c.d87, -2)::BIGINT // 100 AS d87,
    round_even(c.d83 + c.d87, -2)::BIGINT // 100 AS d83_87,
    round_even(c.d18, -2)::BIGINT // 100 AS d18,
    round_even(c.d83 + c.d87 + c.d18, -2)::BIGINT // 100 AS total
FROM (
    SELECT month, block, row_no, name, style, sum(d83) AS d83, sum(d87) AS d87, sum(d18) AS d18
    FROM history_cells
    GROUP BY ALL
) c
