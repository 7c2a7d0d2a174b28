WITH RECURSIVE receipts AS (
    SELECT office, budget, chapter, list(amount) AS amounts
    FROM usable
    WHERE amount > 0 AND code IS NOT NULL
    GROUP BY ALL
),
clipped AS (
    SELECT *, len(amounts) AS records, 0 AS rounds FROM receipts
    UNION ALL
    SELECT office, budget, chapter, list(amount) FILTER (stays), records, rounds + 1
    FROM (
        SELECT *, abs(ln(amount) - avg(ln(amount)) OVER peers) <= 3 * stddev_pop(ln(amount)) OVER peers + 1e-9 AS stays
        FROM (SELECT * EXCLUDE (amounts), unnest(amounts) AS amount FROM clipped)
        WINDOW peers AS (PARTITION BY office, budget, chapter)
    )
    GROUP BY office, budget, chapter, records, rounds
    HAVING NOT bool_and(stays)
)
SELECT office, budget, chapter, len(amounts) AS kept, records - len(amounts) AS dropped, rounds,
    list_min(amounts) AS low, list_max(amounts) AS high, exp(list_avg([ln(amount) FOR amount IN amounts])) AS typical
FROM clipped
QUALIFY rounds = max(rounds) OVER (PARTITION BY office, budget, chapter)
