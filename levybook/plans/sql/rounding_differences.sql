SELECT bank_date, row_no, name, round_even(d83 + d87 + d18, -2)::BIGINT // 100 AS shown_total,
    shown_total - (round_even(d83, -2) + round_even(d87, -2) + round_even(d18, -2))::BIGINT // 100 AS across,
    shown_total - rounded_line_totals::BIGINT // 100 AS down
FROM history_cells
WHERE block = 'main' AND (across <> 0 OR down <> 0)
