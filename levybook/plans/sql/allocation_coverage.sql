WITH per_clause AS (
    SELECT district, budget, section, code, entry_no, clause_no, weight, sum(amount)::BIGINT AS amount,
        bool_or(line_code IN (SELECT line_code FROM subtotal_lines WHERE subtotal_id = 'state')) AS in_state,
        bool_or(line_code IN (SELECT line_code FROM subtotal_lines WHERE subtotal_id = 'town')) AS in_town
    FROM tried
    GROUP BY ALL
),
weights AS (
    SELECT district, budget, section, code, amount,
        coalesce(sum(weight) FILTER (in_state), 0) AS state_weight,
        coalesce(sum(weight) FILTER (in_town), 0) AS town_weight
    FROM per_clause
    GROUP BY ALL
)
SELECT *,
    CASE WHEN state_weight + town_weight = 0 THEN 'none' WHEN state_weight + town_weight = 1 THEN 'full'
        WHEN state_weight + town_weight > 1 THEN 'over' ELSE 'under' END AS verdict,
    amount * (1 - state_weight - town_weight) AS unallocated
FROM weights
