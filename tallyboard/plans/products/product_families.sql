WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM ${products_sold_together}
    WHERE 10 * pair_baskets >= greatest(baskets_a, baskets_b)
        AND product_a IN (SELECT product_id FROM products)
        AND product_b IN (SELECT product_id FROM products)
), relatives AS (
    SELECT product_id, product_id AS kin FROM products
    UNION
    SELECT r.product_id, partner FROM relatives r JOIN links l ON l.product_id = r.kin
)
SELECT product_id, min(kin) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM links l WHERE l.product_id = r.product_id) AS link_count
FROM relatives r
GROUP BY product_id
