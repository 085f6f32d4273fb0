WITH days AS (
    SELECT agent_id, sale_ts::DATE AS sale_date,
           sum(net_amount) AS day_sales, sum(list_amount) AS listed
    FROM ${listed_sales}
    GROUP BY ALL
)
SELECT agent_id, sale_date, day_sales,
       sum(day_sales) OVER short_span AS sales_30d,
       sum(day_sales) OVER long_span AS sales_365d,
       100 * (sum(listed - day_sales) OVER short_span)::DOUBLE
           / nullif(sum(listed) OVER short_span, 0) AS discount_30d,
       100 * (sum(listed - day_sales) OVER long_span)::DOUBLE
           / nullif(sum(listed) OVER long_span, 0) AS discount_365d
FROM days
WINDOW short_span AS (PARTITION BY agent_id ORDER BY sale_date RANGE INTERVAL 29 DAY PRECEDING),
       long_span AS (PARTITION BY agent_id ORDER BY sale_date RANGE INTERVAL 364 DAY PRECEDING)
