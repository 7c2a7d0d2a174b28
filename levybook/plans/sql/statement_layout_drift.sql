WITH declared AS (
    SELECT file_id, office, received_at,
        string_agg(field_name || ':' || field_type || ':' || width, ',' ORDER BY field_no) AS layout,
        bool_or(record_offset = 12 AND width = 1) AND bool_or(record_offset = 16 AND width = 8)
            AND bool_or(record_offset = 24 AND width = 17) AS offsets_hold
    FROM selection JOIN fields USING (file_id)
    WHERE selected
    GROUP BY ALL
)
SELECT office, layout, count(*) AS files, min(received_at) AS first_seen, max(received_at) AS last_seen,
    layout = (SELECT layout FROM declared GROUP BY layout ORDER BY count(*) DESC, layout LIMIT 1) AS usual,
    offsets_hold
FROM declared
GROUP BY office, layout, offsets_hold
