SELECT bank_date, line_code, block, line_position, name, d83, d87, d83 + d87 AS d83_87, d18, d83 + d87 + d18 AS total
FROM history_line_cells JOIN lines USING (line_code)
