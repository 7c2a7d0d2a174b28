SELECT bank_date, row_no, line_code, c.name,
    round_even(c.d83, -2)::BIGINT // 100 AS d83,
    round_even(c.d87, -2)::BIGINT // 100 AS d87,
    round_even(c.d83 + c.d87, -2)::BIGINT // 100 AS d83_87,
    round_even(c.d18, -2)::BIGINT // 100 AS d18,
    round_even(c.d83 + c.d87 + c.d18, -2)::BIGINT // 100 AS total
FROM inbox_cells c JOIN skeleton USING (block, row_no)
WHERE block = 'footer'
