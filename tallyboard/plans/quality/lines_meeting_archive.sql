-- The incoming lines that meet the four archive tables. Here sales_agents holds both sides.
WITH people AS (
    SELECT line_id, rtrim(user_name, ' ') AS name_key FROM ${onboard_agents}
), children AS (
    SELECT 'target_feed' AS table_name, line_id, agent_id, NULL::BIGINT AS product_id,
           a.target_amount IS NOT NULL AS is_archived
    FROM target_feed LEFT JOIN archived_sales_targets a USING (agent_id, target_year)
    UNION
    SELECT 'sales_feed', line_id, agent_id, product_id, a.quantity IS NOT NULL
    FROM ${till_lines} LEFT JOIN archived_agent_sales a USING (sale_ts, agent_id, product_id)
    UNION
    SELECT 'sale_corrections', change_id, agent_id, product_id, a.quantity IS NOT NULL
    FROM sale_corrections LEFT JOIN archived_agent_sales a USING (sale_ts, agent_id, product_id)
)
SELECT 'agent_roster' AS table_name, line_id, 'retired_name' AS finding, min(agent_id) AS owner_id
FROM people JOIN archived_sales_agents ON name_key = lower(rtrim(user_name, ' '))
GROUP BY line_id
UNION ALL
SELECT 'product_feed', line_id, 'retired_name', min(product_id)
FROM product_feed f JOIN archived_products a ON lower(rtrim(f.sku, ' ')) = lower(rtrim(a.sku, ' '))
GROUP BY line_id
UNION ALL
SELECT table_name, line_id, 'archived_key', agent_id FROM children WHERE is_archived
UNION ALL
SELECT table_name, line_id, 'archived_agent', agent_id
FROM children SEMI JOIN archived_sales_agents USING (agent_id)
UNION ALL
SELECT table_name, line_id, 'archived_product', product_id
FROM children SEMI JOIN archived_products USING (product_id)
