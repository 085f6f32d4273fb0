WITH new_ids AS (
    SELECT agent_id, 999 + row_number() OVER (ORDER BY sha256('trial-secret:' || agent_id)) AS new_id
    FROM (
        SELECT agent_id FROM sales_agents
        UNION SELECT agent_id FROM sales_targets
        UNION SELECT agent_id FROM agent_sales
    )
)
SELECT new_id AS agent_id, 'agent.' || new_id AS user_name, from_date, to_date, target_amount,
       sales, sales_prev_year, discount_percent
FROM ${period_figures} JOIN new_ids USING (agent_id)
