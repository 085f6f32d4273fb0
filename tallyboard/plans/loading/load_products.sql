WITH judged AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN line_id > min(line_id) OVER (PARTITION BY fault, sku_key) THEN 'duplicate'
                ELSE 'loaded' END AS outcome
    FROM ${catalogue_lines}
)
SELECT line_id, outcome,
       CASE WHEN outcome = 'loaded'
            THEN 1999 + row_number() OVER (PARTITION BY outcome ORDER BY line_id) END AS product_id,
       sku,
       CASE WHEN outcome = 'loaded' THEN price END AS list_price
FROM judged
