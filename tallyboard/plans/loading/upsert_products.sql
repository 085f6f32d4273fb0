WITH latest AS (
    SELECT line_id, sku, sku_key,
           {'product_name': product_name, 'color': color, 'product_size': product_size,
            'list_price': price} AS sent
    FROM ${catalogue_lines}
    WHERE fault IS NULL AND effective_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_key ORDER BY effective_at DESC, line_id DESC) = 1
), stored AS (
    SELECT product_id, sku, lower(rtrim(sku, ' ')) AS sku_key,
           struct_pack(product_name, color, product_size, list_price) AS kept
    FROM products
)
SELECT product_id, stored.sku, unnest(coalesce(sent, kept)),
       CASE WHEN sent IS NOT NULL AND sent IS DISTINCT FROM kept THEN 'updated'
            ELSE 'unchanged' END AS merge_result
FROM stored LEFT JOIN latest USING (sku_key)
UNION ALL
SELECT (SELECT coalesce(max(product_id), 1999) FROM products)
           + row_number() OVER (ORDER BY line_id),
       sku, unnest(sent), 'inserted'
FROM latest ANTI JOIN stored USING (sku_key)
