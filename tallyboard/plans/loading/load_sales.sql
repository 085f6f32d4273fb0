SELECT line_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN s.quantity IS NOT NULL
                OR line_id > min(line_id) OVER (PARTITION BY fault, sale_ts, agent_id, product_id)
                THEN 'duplicate'
            ELSE 'loaded' END AS outcome,
       sale_ts, agent_id, product_id, l.quantity, l.unit_price
FROM ${till_lines} l LEFT JOIN agent_sales s USING (sale_ts, agent_id, product_id)
