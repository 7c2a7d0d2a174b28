SELECT file_id, record_no, byte_offset,
    CASE WHEN amount_hex = repeat('20', 17) THEN 'blank' ELSE 'not_integer' END AS reason, amount_hex AS raw_hex
FROM verdicts JOIN whole_records r USING (file_id)
WHERE selected AND status IN ('truncated', 'bad_amount') AND r.amount IS NULL
UNION ALL
SELECT file_id, (count(record_no) + 1)::INT, header_length + count(record_no) * record_length, 'cut', NULL
FROM verdicts JOIN headers USING (file_id) LEFT JOIN whole_records USING (file_id)
WHERE selected AND status = 'truncated' AND record_count > 0
GROUP BY file_id, header_length, record_length
