WITH texts AS (
    SELECT 'agent_roster' AS table_name, line_id, column_name, content
    FROM agent_roster UNPIVOT (content FOR column_name IN (first_name, last_name))
    UNION ALL
    SELECT 'product_feed', line_id, column_name, content
    FROM product_feed UNPIVOT (content FOR column_name IN (sku, product_name, color, product_size))
), numbers AS (
    SELECT 'sales_feed' AS table_name, line_id, column_name, trim(content, ' ') AS content
    FROM sales_feed UNPIVOT (content FOR column_name IN (quantity, unit_price))
    UNION
    SELECT 'product_feed', line_id, 'list_price', list_price::VARCHAR FROM product_feed
    UNION
    SELECT 'target_feed', line_id, 'target_amount', target_amount::VARCHAR FROM target_feed
), digits AS (
    SELECT *, ltrim(split_part(content, '.', 1), '+-0') AS whole,
           split_part(content, '.', 2) AS fraction
    FROM numbers
    WHERE regexp_full_match(content, '[+-]?\d+(\.\d+)?')
), sizes AS (
    SELECT table_name, line_id, column_name,
           CASE WHEN column_name IN ('sku', 'product_size') THEN 30 ELSE 100 END AS allowed_size,
           length(rtrim(content, ' '))::INT AS found_size
    FROM texts
    UNION ALL
    SELECT table_name, line_id, column_name, 10,
           length(whole)::INT + (trim(whole, '9') = '' AND fraction >= '995')::INT
    FROM digits
)
SELECT * FROM sizes WHERE found_size > allowed_size
