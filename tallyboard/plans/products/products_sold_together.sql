WITH items AS (
    SELECT agent_id, sale_ts, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM agent_sales
    WHERE quantity > 0
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM items a JOIN items b USING (agent_id, sale_ts)
    WHERE a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT *, pair_baskets / baskets_a AS confidence,
       pair_baskets * (SELECT count(DISTINCT (agent_id, sale_ts)) FROM items)
           / (baskets_a * baskets_b) AS lift
FROM pairs
