SELECT *, rank() OVER (PARTITION BY month, line_code ORDER BY value DESC)::INT AS place,
    value::DOUBLE / nullif(sum(value) OVER (PARTITION BY month, line_code), 0)::DOUBLE AS share
FROM monthly
WHERE line_code IN (SELECT line_code FROM lines WHERE block = 'main')
