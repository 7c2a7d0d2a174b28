SELECT block, row_no, s.line_code, subtotal_id, s.name, count(m.line_code)::INT AS members, s.style
FROM skeleton s JOIN row_lines m USING (block, row_no)
GROUP BY ALL
