WITH matched AS (
    SELECT r.sale_ts, r.agent_id, r.product_id, r.quantity,
           o.sale_ts AS original_ts, o.quantity AS original_quantity,
           r.unit_price - o.unit_price AS price_difference
    FROM agent_sales r
    LEFT JOIN agent_sales o
        ON o.agent_id = r.agent_id AND o.product_id = r.product_id AND o.quantity > 0
        AND o.sale_ts < r.sale_ts AND o.sale_ts >= r.sale_ts - INTERVAL 90 DAY
    WHERE r.quantity < 0
    QUALIFY row_number() OVER (
        PARTITION BY r.sale_ts, r.agent_id, r.product_id ORDER BY o.sale_ts DESC) = 1
)
SELECT *,
       -sum(quantity) OVER (PARTITION BY agent_id, product_id, original_ts ORDER BY sale_ts)
           > original_quantity AS over_returned
FROM matched
