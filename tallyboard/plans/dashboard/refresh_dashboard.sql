WITH corrected AS (SELECT * EXCLUDE (origin) FROM ${apply_sale_corrections}),
revised AS (SELECT agent_id, target_year, target_amount FROM ${merge_targets}),
earlier AS ${sales_dashboard},
later AS (
    WITH agent_sales AS (FROM corrected), sales_targets AS (FROM revised)
    FROM ${sales_dashboard}
)
SELECT agent_id, from_date, n.to_date, n.target_amount, n.sales, n.sales_prev_year,
       n.discount_percent, o.sales AS old_sales,
       CASE WHEN o.to_date IS NULL THEN 'new'
            WHEN n.to_date <> o.to_date OR n.target_amount <> o.target_amount
                OR n.sales IS DISTINCT FROM o.sales
                OR n.sales_prev_year IS DISTINCT FROM o.sales_prev_year THEN 'restated'
            ELSE 'same' END AS refresh_result
FROM later n LEFT JOIN earlier o USING (agent_id, from_date)
