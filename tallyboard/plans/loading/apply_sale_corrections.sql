SELECT sale_ts, agent_id, product_id,
       coalesce(c.quantity, s.quantity) AS quantity,
       coalesce(c.unit_price, s.unit_price) AS unit_price,
       CASE WHEN change_id IS NULL THEN 'stored'
            WHEN s.quantity IS NULL THEN 'inserted'
            ELSE 'updated' END AS origin
FROM agent_sales s FULL JOIN ${final_changes} c USING (sale_ts, agent_id, product_id)
WHERE change_kind IS DISTINCT FROM 'delete'
