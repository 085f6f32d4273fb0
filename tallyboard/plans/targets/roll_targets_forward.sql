WITH RECURSIVE chain AS (
    SELECT agent_id, target_year, target_amount::DECIMAL(18, 2) AS target_amount,
           false AS is_planned,
           year(lead(target_year) OVER (PARTITION BY agent_id ORDER BY target_year)) AS next_stored
    FROM sales_targets
    UNION ALL
    SELECT agent_id, make_date(year(target_year) + 1, 1, 1),
           floor(target_amount::DECIMAL(30, 2) * 1.05), true, next_stored
    FROM chain
    WHERE year(target_year) + 1 < least(next_stored, 2028)
)
SELECT * EXCLUDE (next_stored) FROM chain
