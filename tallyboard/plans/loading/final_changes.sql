-- For each sale, the usable correction that was made last.
SELECT *
FROM sale_corrections
WHERE sale_ts IS NOT NULL AND agent_id IS NOT NULL AND product_id IS NOT NULL
    AND (change_kind = 'delete'
         OR change_kind = 'upsert' AND quantity IS NOT NULL AND unit_price IS NOT NULL
             AND agent_id IN (SELECT agent_id FROM sales_agents)
             AND product_id IN (SELECT product_id FROM products))
QUALIFY row_number() OVER (
    PARTITION BY sale_ts, agent_id, product_id ORDER BY changed_at DESC, change_id DESC) = 1
