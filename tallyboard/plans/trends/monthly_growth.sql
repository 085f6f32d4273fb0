WITH months AS (
    SELECT agent_id, date_trunc('month', sale_ts)::DATE AS month_start, sum(net_amount) AS sales
    FROM ${sale_amounts}
    GROUP BY ALL
)
SELECT m.*, coalesce(p.sales, 0) AS prev_month_sales, coalesce(y.sales, 0) AS year_ago_sales,
       CASE WHEN p.sales > 0 THEN 100 * (m.sales - p.sales)::DOUBLE / p.sales END
           AS month_growth_percent,
       CASE WHEN y.sales > 0 THEN 100 * (m.sales - y.sales)::DOUBLE / y.sales END
           AS year_growth_percent
FROM months m
LEFT JOIN months p ON p.agent_id = m.agent_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.agent_id = m.agent_id AND y.month_start = m.month_start - INTERVAL 1 YEAR
