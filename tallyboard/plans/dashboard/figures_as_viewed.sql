WITH views AS (
    SELECT request_id, requested_at, agent_id, from_date, to_date, t.target_amount
    FROM ${answer_dashboard_requests}
    JOIN ${page_views} USING (request_id)
    JOIN ${target_periods} t USING (agent_id, from_date)
), totals AS (
    SELECT request_id, v.agent_id, from_date, target_amount,
           sum(net_amount) AS sales, sum(list_amount) AS listed
    FROM views v
    LEFT JOIN ${listed_sales} s
        ON s.agent_id = v.agent_id AND sale_ts BETWEEN from_date AND requested_at
        AND sale_ts < to_date
    GROUP BY ALL
)
SELECT * EXCLUDE (listed),
       100 * (listed - sales)::DOUBLE / nullif(listed, 0) AS discount_percent,
       CASE WHEN coalesce(sales, 0) < 0.9 * target_amount THEN 'red'
            WHEN coalesce(sales, 0) >= target_amount THEN 'green'
            ELSE 'orange' END AS status
FROM totals
