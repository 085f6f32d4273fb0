WITH children AS (
    SELECT 'agent_sales' AS table_name, agent_id, product_id FROM agent_sales
    UNION ALL SELECT 'sales_targets', agent_id, NULL FROM sales_targets
    UNION ALL SELECT 'target_feed', agent_id, NULL FROM target_feed
    UNION ALL SELECT 'sales_feed', agent_id, product_id FROM (SELECT DISTINCT * FROM sales_feed)
    UNION ALL
    SELECT 'sale_corrections', agent_id, product_id FROM (SELECT DISTINCT * FROM sale_corrections)
), parents AS (
    SELECT 'agent_id' AS column_name, agent_id AS missing_id FROM sales_agents
    UNION ALL SELECT 'product_id', product_id FROM products
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM (FROM children UNPIVOT (missing_id FOR column_name IN (agent_id, product_id)))
ANTI JOIN parents USING (column_name, missing_id)
GROUP BY ALL
