WITH months AS (
    SELECT *, unnest(range(1, 13))::INT AS month_no FROM sales_targets
), monthly AS (
    SELECT m.*, coalesce(sum(net_amount), 0) AS month_sales,
           dayofyear(last_day(make_date(year(target_year), month_no, 1))) AS days_gone,
           dayofyear(make_date(year(target_year), 12, 31)) AS days_in_year
    FROM months m
    LEFT JOIN ${sale_amounts} s
        ON s.agent_id = m.agent_id AND sale_year = year(target_year) AND month(sale_ts) = month_no
    GROUP BY ALL
)
SELECT agent_id, target_year, month_no, month_sales,
       sum(month_sales) OVER (PARTITION BY agent_id, target_year ORDER BY month_no) AS year_to_date,
       target_amount::DOUBLE * days_gone / days_in_year AS due_amount,
       year_to_date * days_in_year >= target_amount * days_gone AS on_pace
FROM monthly
