SELECT office, code, count(*) AS estimated_records, sum(count(*)) OVER ()::BIGINT AS total_records
FROM usable
WHERE code IS NOT NULL
GROUP BY office, code
QUALIFY estimated_records * 1000 >= total_records
