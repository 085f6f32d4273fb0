WITH holders AS (
    SELECT 'agent_sales' AS table_name, line_id, sale_ts AS key_ts, agent_id, product_id
    FROM ${till_lines}
    WHERE product_id IS NOT NULL
    UNION ALL SELECT 'agent_sales', NULL, sale_ts, agent_id, product_id FROM agent_sales
    UNION ALL SELECT 'sales_targets', line_id, target_year, agent_id, NULL FROM target_feed
    UNION ALL SELECT 'sales_targets', NULL, target_year, agent_id, NULL FROM sales_targets
)
SELECT table_name, min(line_id) AS first_line_id, key_ts, agent_id, product_id,
       count(*) - count(line_id) AS stored_rows, count(line_id) AS incoming_rows
FROM holders
WHERE key_ts IS NOT NULL AND agent_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
