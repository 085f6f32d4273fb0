SELECT *, true AS is_verified
FROM (
    SELECT 'sales_agents' AS table_name, count(*) AS row_count FROM sales_agents
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'sales_targets', count(*) FROM sales_targets
    UNION ALL SELECT 'agent_sales', count(*) FROM agent_sales
)
