WITH sold AS (
    SELECT * FROM agent_sales WHERE quantity > 0
), medians AS (
    SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM sold
    GROUP BY product_id
    HAVING count(*) >= 10
), compared AS (
    SELECT *, abs(unit_price - median_price) AS deviation FROM sold JOIN medians USING (product_id)
), spreads AS (
    SELECT product_id, list_sort(list(deviation))[(count(*) + 1) // 2] AS median_deviation
    FROM compared
    GROUP BY product_id
)
SELECT sale_ts, agent_id, product_id, unit_price, median_price, median_deviation
FROM compared JOIN spreads USING (product_id)
WHERE deviation > 5 * median_deviation AND deviation > 0.25 * abs(median_price)
