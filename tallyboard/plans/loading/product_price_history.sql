WITH changes AS (
    SELECT *
    FROM ${announced_prices}
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY sku_key ORDER BY effective_at)
)
SELECT sku_key, (row_number() OVER in_order)::INT AS version_no, effective_at AS valid_from,
       lead(effective_at, 1, TIMESTAMP '2099-12-31') OVER in_order AS valid_to, price AS list_price
FROM changes
WINDOW in_order AS (PARTITION BY sku_key ORDER BY effective_at)
