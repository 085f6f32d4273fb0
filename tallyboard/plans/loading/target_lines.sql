-- Incoming targets with their amount in cents and their first fault.
SELECT *, TRY_CAST(round(target_amount, 2) AS DECIMAL(12, 2)) AS amount,
       CASE WHEN agent_id IS NULL OR target_year IS NULL OR target_amount IS NULL THEN 'missing'
            WHEN amount IS NULL THEN 'out_of_bounds'
            WHEN dayofyear(target_year) <> 1 THEN 'bad_date'
            WHEN agent_id NOT IN (SELECT agent_id FROM sales_agents) THEN 'unknown_agent'
       END AS fault
FROM target_feed
