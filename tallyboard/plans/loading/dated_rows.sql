-- All sales and targets, and whether their period is closed on the day in the one-row table "cutoff".
WITH boundaries AS (
    SELECT agent_id, max(target_year) AS boundary
    FROM sales_targets
    WHERE target_year <= (FROM cutoff)
    GROUP BY ALL
)
SELECT *, dated < coalesce(boundary, (FROM cutoff)) AS moves
FROM (
    SELECT 'agent_sales' AS table_name, agent_id, product_id, sale_ts AS dated, net_amount
    FROM ${sale_amounts}
    UNION ALL
    SELECT 'sales_targets', agent_id, NULL, target_year, NULL FROM sales_targets
)
LEFT JOIN boundaries USING (agent_id)
