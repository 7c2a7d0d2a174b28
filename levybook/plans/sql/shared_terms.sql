WITH
-- The rule file, one row per clause.
clauses AS (
    SELECT entry_no, clause_no::INT AS clause_no, line_code, clause.*,
        coalesce(clause.coef, 1)::DECIMAL(9, 6) AS weight
    FROM (SELECT *, unnest(clauses) AS clause, generate_subscripts(clauses, 1) AS clause_no FROM tax_rules)
    WHERE clause IS NOT NULL
),

-- The rows of the report, and the lines that each one adds up.
lines AS (
    SELECT *, (row_number() OVER (PARTITION BY block ORDER BY line_no) - 1)::INT AS line_position
    FROM report_layout
),
subtotal_lines AS (
    SELECT s.subtotal_id, l.line_code
    FROM report_subtotals s JOIN lines l ON l.block = 'main' AND list_contains(s.line_nos, l.line_no)
),
unstyled_rows AS (
    SELECT block, row_number() OVER (PARTITION BY block ORDER BY line_position, seq NULLS FIRST)::INT AS row_no,
        line_code, subtotal_id, name
    FROM (
        SELECT block, line_position, line_code, name FROM lines
        UNION ALL BY NAME
        SELECT l.block, l.line_position, p.seq, s.subtotal_id, s.name
        FROM subtotal_placements p
        JOIN report_subtotals s USING (subtotal_id)
        JOIN lines l ON l.block = 'main' AND l.line_position = p.after_pos
    )
),
skeleton AS (
    SELECT r.*, coalesce(string_agg(s.style, ' ' ORDER BY s.seq), '') AS style
    FROM unstyled_rows r LEFT JOIN report_styles s ON r.block = 'main' AND list_contains(s.markers, r.row_no - 2)
    GROUP BY ALL
),
row_lines AS (
    SELECT r.block, r.row_no, r.name, r.style, coalesce(r.line_code, m.line_code) AS line_code
    FROM skeleton r LEFT JOIN subtotal_lines m USING (subtotal_id)
),

-- The ledger history, and the rules applied to it.
usable AS (
    SELECT l.*, o.district, date_trunc('month', l.bank_date)::DATE AS month,
        substr(code, 1, 4) AS chapter, substr(code, 5, 2) AS paragraph, substr(code, 7, 2) AS article
    FROM ledger_records l JOIN offices o USING (office)
    WHERE l.bank_date IS NOT NULL AND l.amount IS NOT NULL
),
tried AS (
    SELECT u.*, c.entry_no, c.clause_no, c.line_code, c.weight, u.amount::DECIMAL(19, 0) * c.weight AS value
    FROM usable u LEFT JOIN clauses c ON c.budget = u.budget AND c.chapter = u.chapter
        AND (c.section IS NULL OR c.section = u.section) AND (c.paragraph IS NULL OR c.paragraph = u.paragraph)
        AND (c.article IS NULL OR c.article = u.article) AND (c.district IS NULL OR c.district = u.district)
),
matches AS (SELECT * FROM tried WHERE entry_no IS NOT NULL),
unmatched AS (SELECT * FROM tried WHERE entry_no IS NULL),
daily AS (SELECT bank_date, line_code, district, sum(value) AS value FROM matches GROUP BY ALL),
monthly AS (SELECT month, line_code, district, sum(value) AS value FROM matches GROUP BY ALL),
ledger_days AS (SELECT DISTINCT bank_date, month FROM usable),
history_line_cells AS (
    SELECT d.bank_date, d.month, l.line_code,
        coalesce(sum(t.value) FILTER (t.district = 83), 0) AS d83,
        coalesce(sum(t.value) FILTER (t.district = 87), 0) AS d87,
        coalesce(sum(t.value) FILTER (t.district = 18), 0) AS d18
    FROM (SELECT *, unnest((SELECT list(line_code) FROM lines)) AS line_code FROM ledger_days) d
    JOIN lines l USING (line_code)
    LEFT JOIN daily t USING (bank_date, line_code)
    GROUP BY ALL
),
history_cells AS (
    SELECT bank_date, d.month, block, row_no, name, style,
        coalesce(sum(d83), 0) AS d83, coalesce(sum(d87), 0) AS d87, coalesce(sum(d18), 0) AS d18,
        coalesce(sum(round_even(d83 + d87 + d18, -2)), 0) AS rounded_line_totals
    FROM (SELECT *, unnest((SELECT list(r) FROM row_lines r), recursive := true) FROM ledger_days) d
    LEFT JOIN history_line_cells USING (bank_date, line_code)
    GROUP BY ALL
),
deliveries AS (
    SELECT statement_id, office, bank_date, (received_at::DATE - bank_date)::INT AS delay
    FROM (SELECT DISTINCT ON (statement_id) * FROM ledger_records ORDER BY statement_id, record_no)
    WHERE bank_date IS NOT NULL AND office IN (SELECT office FROM offices)
),

-- The inbox: names, headers, fields, records and verdicts.
names AS (
    SELECT file_id, folder, file_name, received_at, try_cast(name[3] AS INT) AS budget, name[4] AS scope,
        name[5] AS kind, name[10:12] AS office,
        CASE WHEN regexp_full_match(name[6:7], '[0-9A-Za-z]{2}') THEN try(make_date(2024,
            instr('123456789ABC', upper(name[6])), instr('123456789ABCDEFGHIJKLMNOPQRSTUV', upper(name[7]))))
        END AS bank_date
    FROM (
        SELECT *, CASE WHEN length(file_name) = 12 AND file_name[3] BETWEEN '0' AND '9' AND file_name[9] = '.'
            THEN file_name END AS name
        FROM statement_files
    )
),
selection AS (
    SELECT n.*, o.district, o.consolidated, coalesce(kind = '0' AND CASE
        WHEN o.consolidated THEN budget = 0 OR (budget = 1 AND scope = '0') ELSE scope = '1' END, false) AS selected
    FROM names n LEFT JOIN offices o USING (office)
),
headers AS (
    SELECT file_id, content, octet_length(content) AS size_bytes,
        try_cast('0x' || head[15:16] || head[13:14] || head[11:12] || head[9:10] AS BIGINT) AS record_count,
        try_cast('0x' || head[19:20] || head[17:18] AS INT) AS header_length,
        try_cast('0x' || head[23:24] || head[21:22] AS INT) AS record_length
    FROM (SELECT *, CASE WHEN octet_length(content) >= 12 THEN hex(content[1:12]) END AS head FROM statement_files)
),
descriptors AS (
    SELECT file_id, field_no, [('0x' || pair)::INT FOR pair IN regexp_extract_all(digits, '..')] AS bytes
    FROM (
        SELECT file_id, unnest(slots) AS digits, generate_subscripts(slots, 1)::INT AS field_no
        FROM (SELECT file_id, regexp_extract_all(hex(content[33:header_length]), '.{64}') AS slots FROM headers)
    )
),
fields AS (
    SELECT file_id, field_no,
        split_part(array_to_string([chr(byte) FOR byte IN bytes[1:11]], ''), chr(0), 1) AS field_name,
        chr(bytes[12]) AS field_type, bytes[17] AS width,
        (1 + sum(bytes[17]) OVER so_far - bytes[17])::INT AS record_offset
    FROM descriptors
    WINDOW so_far AS (PARTITION BY file_id ORDER BY field_no)
    QUALIFY NOT bool_or(bytes[1] = 13) OVER so_far
),
-- Files are cut into blocks of 100 records first, so that a large one is not copied for every record.
record_blocks AS (
    SELECT file_id, header_length, record_length, skipped, least(present - skipped, 100) AS held,
        content[header_length + skipped * record_length + 1:header_length + (skipped + 100) * record_length] AS bytes
    FROM (
        SELECT *, unnest(range(0, present, 100)) AS skipped
        FROM (SELECT *, least(record_count, (size_bytes - header_length) // record_length) AS present FROM headers)
        WHERE record_length >= 41
    )
),
whole_records AS (
    SELECT file_id, (skipped + n + 1)::INT AS record_no, header_length + (skipped + n) * record_length AS byte_offset,
        hex(raw[25:41]) AS amount_hex, raw[1:1] = '*' AS deleted, chr(('0x' || hex(raw[13:13]))::INT) AS section,
        array_to_string([chr(('0x' || hex(raw[i:i]))::INT) FOR i IN range(17, 25)], '') AS code,
        CASE WHEN regexp_full_match(raw[25:41]::TEXT, ' *[+-]?[0-9]+ *') THEN try_cast(raw[25:41]::TEXT AS BIGINT) END
            AS amount
    FROM (
        SELECT * EXCLUDE (bytes), bytes[n * record_length + 1:n * record_length + 41] AS raw
        FROM (SELECT *, unnest(range(held)) AS n FROM record_blocks)
    )
),
verdicts AS (
    SELECT s.*, h.record_count AS records, coalesce(r.amount, 0)::BIGINT AS amount, CASE
        WHEN s.district IS NULL THEN 'unknown_office'
        WHEN s.bank_date IS NULL THEN 'bad_date'
        WHEN size_bytes < 32 OR header_length < 32 OR record_length < 41 THEN 'bad_header'
        WHEN size_bytes < header_length + record_count * record_length THEN 'truncated'
        WHEN r.unreadable THEN 'bad_amount'
        ELSE 'accepted' END AS status
    FROM selection s JOIN headers h USING (file_id)
    LEFT JOIN (
        SELECT file_id, sum(amount) AS amount, bool_or(amount IS NULL) AS unreadable FROM whole_records GROUP BY ALL
    ) r USING (file_id)
),
accepted AS (SELECT * FROM verdicts WHERE selected AND status = 'accepted'),
loaded AS (
    SELECT file_id, record_no, bank_date, office, district, budget, section,
        code[1:4] AS chapter, code[5:6] AS paragraph, code[7:8] AS article, r.amount, deleted
    FROM accepted JOIN whole_records r USING (file_id)
),
inbox_matches AS (
    SELECT u.*, c.entry_no, c.clause_no, c.line_code, u.amount::DECIMAL(19, 0) * c.weight AS value
    FROM loaded u JOIN clauses c ON c.budget = u.budget AND c.chapter = u.chapter
        AND (c.section IS NULL OR c.section = u.section) AND (c.paragraph IS NULL OR c.paragraph = u.paragraph)
        AND (c.article IS NULL OR c.article = u.article) AND (c.district IS NULL OR c.district = u.district)
),
inbox_days AS (SELECT DISTINCT bank_date FROM accepted),
inbox_cells AS (
    SELECT bank_date, block, row_no, name, style,
        coalesce(sum(value) FILTER (district = 83), 0) AS d83,
        coalesce(sum(value) FILTER (district = 87), 0) AS d87,
        coalesce(sum(value) FILTER (district = 18), 0) AS d18
    FROM (SELECT *, unnest((SELECT list(r) FROM row_lines r), recursive := true) FROM inbox_days)
    LEFT JOIN inbox_matches USING (bank_date, line_code)
    GROUP BY ALL
)
