SELECT 'line_not_in_layout' AS finding, line_code AS subject FROM tax_rules ANTI JOIN lines USING (line_code)
UNION
SELECT 'line_without_clauses', line_code FROM lines ANTI JOIN clauses USING (line_code)
UNION
SELECT 'repeated_clause', line_code
FROM clauses GROUP BY line_code, budget, chapter, section, paragraph, article, district, coef HAVING count(*) > 1
UNION
SELECT 'unknown_district', district::TEXT FROM clauses ANTI JOIN offices USING (district) WHERE district IS NOT NULL
UNION
SELECT 'district_without_column', district::TEXT FROM offices WHERE district NOT IN (83, 87, 18)
UNION
SELECT 'missing_member', subtotal_id
FROM (SELECT subtotal_id, unnest(line_nos) AS line_no FROM report_subtotals)
WHERE line_no IS NOT NULL AND line_no NOT IN (SELECT line_no FROM lines WHERE block = 'main')
UNION
SELECT 'unplaced_subtotal', subtotal_id FROM report_subtotals ANTI JOIN subtotal_placements USING (subtotal_id)
UNION
SELECT 'unknown_subtotal', subtotal_id FROM subtotal_placements ANTI JOIN report_subtotals USING (subtotal_id)
UNION
SELECT 'placement_out_of_range', subtotal_id
FROM subtotal_placements WHERE after_pos NOT IN (SELECT line_position FROM lines WHERE block = 'main')
UNION
SELECT 'marker_out_of_range', style
FROM (SELECT style, unnest(markers)::BIGINT AS marker FROM report_styles)
WHERE marker IS NOT NULL AND marker + 2 NOT IN (SELECT row_no FROM skeleton WHERE block = 'main')
