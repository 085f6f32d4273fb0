WITH years AS (
    SELECT product_id, sale_year, sum(quantity) AS quantity, sum(net_amount) AS sales
    FROM ${sale_amounts}
    GROUP BY ALL
), paired AS (
    SELECT product_id, sale_year, coalesce(y.sales, 0) AS s1, coalesce(p.sales, 0) AS s0,
           coalesce(y.quantity, 0) AS q1, coalesce(p.quantity, 0) AS q0,
           q0 > 0 AND q1 > 0 AS comparable
    FROM years y
    FULL JOIN (SELECT * REPLACE (sale_year + 1 AS sale_year) FROM years) p
        USING (product_id, sale_year)
)
SELECT product_id, sale_year, s1 AS sales, s0 AS prev_sales,
       CASE WHEN comparable THEN ((q1 - q0) * s0)::DOUBLE / q0 ELSE 0 END AS volume_effect,
       CASE WHEN comparable THEN (s1 * q0 - s0 * q1)::DOUBLE / q0 ELSE 0 END AS price_effect,
       CASE WHEN comparable THEN 0 ELSE (s1 - s0)::DOUBLE END AS other_effect
FROM paired
