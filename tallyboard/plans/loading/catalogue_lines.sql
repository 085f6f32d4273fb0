-- Catalogue lines with their price in cents, null if it is too large, and their first fault.
SELECT *, lower(rtrim(sku, ' ')) AS sku_key,
       TRY_CAST(round(list_price, 2) AS DECIMAL(12, 2)) AS price,
       CASE WHEN sku IS NULL OR product_name IS NULL OR list_price IS NULL THEN 'missing'
            WHEN length(rtrim(sku, ' ')) > 30 OR length(rtrim(product_size, ' ')) > 30
                OR length(rtrim(product_name, ' ')) > 100 OR length(rtrim(color, ' ')) > 100
                OR price IS NULL THEN 'out_of_bounds' END AS fault
FROM product_feed
