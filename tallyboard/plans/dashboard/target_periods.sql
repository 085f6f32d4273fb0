SELECT agent_id,
       target_year AS from_date,
       lead(target_year, 1, DATE '2099-12-31')
           OVER (PARTITION BY agent_id ORDER BY target_year) AS to_date,
       target_amount
FROM sales_targets
