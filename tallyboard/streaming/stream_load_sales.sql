SELECT sale_ts, agent_id, product_id, quantity, unit_price, line_id
FROM ${load_sales}
WHERE outcome = 'loaded'
