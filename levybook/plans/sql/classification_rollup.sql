SELECT month, budget, level, prefix, count(*) AS records, sum(greatest(amount, 0))::BIGINT AS receipts,
    sum(least(amount, 0))::BIGINT AS refunds, sum(amount)::BIGINT AS net
FROM (
    SELECT *, 'budget' AS level, '' AS prefix FROM usable
    UNION ALL
    SELECT *, unnest(['chapter', 'paragraph', 'article']), unnest([code[1:4], code[1:6], code])
    FROM usable WHERE regexp_full_match(code, '[0-9]{8}')
    UNION ALL
    SELECT *, 'unclassified', '' FROM usable WHERE code IS NULL OR NOT regexp_full_match(code, '[0-9]{8}')
)
GROUP BY ALL
