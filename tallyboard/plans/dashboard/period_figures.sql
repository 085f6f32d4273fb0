-- Totals and status for every period of a known agent.
WITH totals AS (
    SELECT a.agent_id, user_name, first_name, last_name, from_date, to_date, target_amount,
           sum(net_amount) AS sales, sum(list_amount) AS listed
    FROM sales_agents a
    JOIN ${target_periods} t ON t.agent_id = a.agent_id
    LEFT JOIN ${listed_sales} s
        ON s.agent_id = a.agent_id AND sale_ts >= from_date AND sale_ts < to_date
    GROUP BY ALL
)
SELECT *,
       lag(sales, 1, 0) OVER (PARTITION BY agent_id ORDER BY from_date) AS sales_prev_year,
       100 * (listed - sales)::DOUBLE / nullif(listed, 0) AS discount_percent,
       CASE WHEN coalesce(sales, 0) < 0.9 * target_amount THEN 'red'
            WHEN coalesce(sales, 0) >= target_amount THEN 'green'
            ELSE 'orange' END AS status
FROM totals
