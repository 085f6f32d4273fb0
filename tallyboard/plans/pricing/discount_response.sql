WITH points AS (
    SELECT *, 100 * (list_price - unit_price)::DOUBLE / list_price AS x, ln(quantity) AS y
    FROM ${listed_sales}
    WHERE quantity > 0 AND list_price > 0 AND unit_price BETWEEN 0.5 * list_price AND list_price
)
SELECT product_id, count(*) AS sale_count, regr_intercept(y, x) AS intercept,
       regr_slope(y, x) AS slope, regr_r2(y, x) AS r_squared
FROM points
GROUP BY product_id
HAVING count(*) >= 30 AND count(DISTINCT unit_price) > 1 AND count(DISTINCT quantity) > 1
