-- The rows of the four stored tables in one shape: a key, the other values as text, and an amount.
SELECT 'sales_agents' AS table_name, agent_id::TEXT AS row_key,
       ['first_name', 'last_name', 'user_name', 'credential'] AS labels,
       [first_name, last_name, user_name, credential] AS texts, NULL::DECIMAL(25, 4) AS amount
FROM sales_agents
UNION ALL
SELECT 'products', product_id::TEXT, ['sku', 'product_name', 'color', 'product_size', 'list_price'],
       [sku, product_name, color, product_size, list_price::TEXT], list_price
FROM products
UNION ALL
SELECT 'sales_targets', concat_ws('|', agent_id, target_year), ['target_amount'],
       [target_amount::TEXT], target_amount
FROM sales_targets
UNION ALL
SELECT 'agent_sales', concat_ws('|', strftime(sale_ts, '%Y-%m-%d %H:%M:%S.%f'), agent_id, product_id),
       ['quantity', 'unit_price'], [quantity::TEXT, unit_price::TEXT], net_amount::DECIMAL(25, 4)
FROM ${sale_amounts}
