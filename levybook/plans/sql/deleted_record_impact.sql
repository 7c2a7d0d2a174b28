SELECT bank_date, line_code, district, sum(value) AS value_all,
    coalesce(sum(value) FILTER (NOT deleted), 0) AS value_live,
    count(DISTINCT (file_id, record_no)) FILTER (deleted) AS deleted_records
FROM inbox_matches
GROUP BY ALL
HAVING bool_or(deleted)
