SELECT agent_id, DATE '2027-01-01' AS target_year, target_amount
FROM sales_targets t JOIN sales_agents USING (agent_id)
QUALIFY t.target_year = max(t.target_year) OVER (PARTITION BY agent_id)
    AND t.target_year < DATE '2027-01-01'
