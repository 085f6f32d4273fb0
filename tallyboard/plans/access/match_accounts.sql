SELECT request_id, agent_id IS NOT NULL AS accepted, agent_id, user_name
FROM ${sign_in_attempts} LEFT JOIN sales_agents USING (agent_id)
