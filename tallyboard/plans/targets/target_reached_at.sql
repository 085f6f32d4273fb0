WITH totals AS (
    SELECT t.agent_id, from_date AS target_year, target_amount, sale_ts,
           sum(net_amount) OVER (PARTITION BY t.agent_id, from_date ORDER BY sale_ts) AS total
    FROM ${target_periods} t
    LEFT JOIN ${sale_amounts} s
        ON s.agent_id = t.agent_id AND sale_ts >= from_date AND sale_ts < to_date
), marked AS (
    SELECT *,
           min(sale_ts) FILTER (total >= 0.9 * target_amount) OVER whole_period AS near_at,
           min(sale_ts) FILTER (total >= target_amount) OVER whole_period AS reached_at
    FROM totals
    WINDOW whole_period AS (PARTITION BY agent_id, target_year)
)
SELECT agent_id, target_year, near_at, reached_at,
       count(*) FILTER (sale_ts > reached_at AND total < target_amount) > 0 AS fell_back
FROM marked
GROUP BY ALL
