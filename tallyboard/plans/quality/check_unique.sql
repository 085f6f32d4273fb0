WITH holders AS (
    SELECT 'user_name' AS column_name, user_name AS spelling, true AS is_stored FROM sales_agents
    UNION ALL SELECT 'user_name', user_name, false FROM ${derive_user_names}
    UNION ALL SELECT 'sku', sku, true FROM products
    UNION ALL SELECT 'sku', sku, false FROM product_feed
)
SELECT column_name, lower(rtrim(spelling, ' ')) AS folded_value,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS incoming_rows,
       count(DISTINCT spelling) AS spellings
FROM holders
WHERE spelling IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
