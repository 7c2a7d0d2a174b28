SELECT *, quantile_disc(abs(value - usual), 0.5) OVER (PARTITION BY line_code, district) AS spread
FROM (
    SELECT *, quantile_disc(value, 0.5) OVER (PARTITION BY line_code, district) AS usual
    FROM daily
    QUALIFY count(*) OVER (PARTITION BY line_code, district) >= 10
)
QUALIFY spread > 0 AND abs(value - usual) > 10 * spread
