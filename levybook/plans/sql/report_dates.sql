SELECT bank_date, min(file_name) AS first_file, count(*) AS files,
    (SELECT count(*) FROM verdicts v WHERE selected AND status <> 'accepted' AND v.bank_date = a.bank_date)
        AS refused_files,
    count(DISTINCT office) AS offices, (SELECT count(*) FROM offices) - count(DISTINCT office) AS silent_offices
FROM accepted a
GROUP BY bank_date
