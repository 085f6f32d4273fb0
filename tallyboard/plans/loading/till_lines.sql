-- Each till line once, with its typed values beside its texts, and its first fault.
WITH texts AS (
    SELECT DISTINCT line_id, batch_id, received_at, agent_id, product_id,
           trim(sale_ts, ' ') AS time_text, trim(quantity, ' ') AS quantity_text,
           trim(unit_price, ' ') AS price_text
    FROM sales_feed
), parsed AS (
    SELECT *,
           CASE WHEN time_text = '' THEN received_at
                WHEN regexp_full_match(
                    time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                    THEN TRY_CAST(time_text AS TIMESTAMP)
           END + INTERVAL 500 MICROSECOND AS later,
           TRY_CAST(regexp_extract(quantity_text, '^([+-]?\d+$|[+-]?\d+\.\d{1,3})\d*$', 1)
                    AS DECIMAL(20, 3)) AS fine_quantity,
           TRY_CAST(regexp_extract(price_text, '^([+-]?\d+$|[+-]?\d+\.\d{1,3})\d*$', 1)
                    AS DECIMAL(20, 3)) AS fine_price
    FROM texts
)
SELECT * EXCLUDE (later, fine_quantity, fine_price),
       CASE WHEN year(later - INTERVAL 500 MICROSECOND) >= 1 AND year(later) <= 9999
            THEN later - to_microseconds(microsecond(later) % 1000) END AS sale_ts,
       TRY_CAST(round(fine_quantity, 2) AS DECIMAL(12, 2)) AS quantity,
       TRY_CAST(round(fine_price, 2) AS DECIMAL(12, 2)) AS unit_price,
       CASE WHEN time_text IS NULL OR quantity_text IS NULL OR price_text IS NULL
                OR agent_id IS NULL OR product_id IS NULL THEN 'missing'
            WHEN sale_ts IS NULL OR quantity IS NULL OR unit_price IS NULL THEN 'unreadable'
            WHEN agent_id NOT IN (SELECT agent_id FROM sales_agents) THEN 'unknown_agent'
            WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
       END AS fault
FROM parsed
