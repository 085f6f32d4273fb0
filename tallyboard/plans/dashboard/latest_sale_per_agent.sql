WITH newest AS (
    SELECT *
    FROM agent_sales
    WHERE sale_ts <= TIMESTAMP '2025-12-31 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY sale_ts DESC, product_id) = 1
)
SELECT agent_id, sale_ts IS NOT NULL AS has_sales, sale_ts, product_id, quantity, unit_price,
       (DATE '2025-12-31' - sale_ts::DATE)::INT AS idle_days
FROM sales_agents LEFT JOIN newest USING (agent_id)
