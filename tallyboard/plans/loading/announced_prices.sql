-- The price last sent for each article and instant.
SELECT sku_key, effective_at, arg_max(price, line_id) AS price
FROM ${catalogue_lines}
WHERE sku IS NOT NULL AND effective_at IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
