SELECT agent_id, user_name,
       row_number() OVER (PARTITION BY agent_id ORDER BY sale_ts DESC, product_id) AS line_no,
       sale_ts, product_id, product_name, quantity, unit_price
FROM agent_sales JOIN sales_agents USING (agent_id) JOIN products USING (product_id)
