SELECT agent_id, from_date, target_amount, coalesce(sales, 0) AS sales, status
FROM ${period_figures}
