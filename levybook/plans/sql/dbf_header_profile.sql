SELECT file_id, size_bytes, record_count, header_length, record_length,
    size_bytes - header_length - record_count * record_length AS spare_bytes,
    ends_with(hex(content), '1A') AS end_mark
FROM headers
