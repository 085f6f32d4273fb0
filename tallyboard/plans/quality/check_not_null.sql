WITH flags AS (
    SELECT 'agent_roster' AS table_name, line_id,
           MAP {'first_name': first_name IS NULL, 'last_name': last_name IS NULL} AS is_null
    FROM agent_roster
    UNION ALL
    SELECT 'product_feed', line_id,
           MAP {'sku': sku IS NULL, 'product_name': product_name IS NULL,
                'list_price': list_price IS NULL}
    FROM product_feed
    UNION ALL
    SELECT 'target_feed', line_id,
           MAP {'agent_id': agent_id IS NULL, 'target_year': target_year IS NULL,
                'target_amount': target_amount IS NULL}
    FROM target_feed
    UNION ALL
    SELECT 'sales_feed', line_id,
           MAP {'sale_ts': sale_ts IS NULL, 'agent_id': agent_id IS NULL,
                'product_id': product_id IS NULL, 'quantity': quantity IS NULL,
                'unit_price': unit_price IS NULL}
    FROM sales_feed
)
SELECT DISTINCT table_name, line_id, column_name
FROM (SELECT *, unnest(map_keys(is_null)) AS column_name FROM flags)
WHERE is_null[column_name]
