WITH scaled AS (
    SELECT *, ((listed - sales) * 10000)::HUGEINT AS part,
           nullif(listed * 10000, 0)::HUGEINT AS whole
    FROM ${closing_figures}
), rounded AS (
    SELECT *, sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // (2 * abs(whole)))
                  AS hundredths
    FROM scaled
)
SELECT agent_id,
       year(from_date)::INT AS tile_year,
       year(from_date)::INT - 1 AS prev_year,
       round(coalesce(sales, 0), 2)::VARCHAR AS sales_text,
       round(coalesce(sales_prev_year, 0), 2)::VARCHAR AS prev_sales_text,
       target_amount::VARCHAR AS target_text,
       (hundredths::DECIMAL(35, 0) * 0.01)::VARCHAR || '%' AS discount_text,
       status
FROM rounded
