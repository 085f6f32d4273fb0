-- The agent whom each name finds, ignoring case and trailing spaces.
SELECT lower(rtrim(user_name, ' ')) AS user_key, min(agent_id) AS agent_id
FROM sales_agents
GROUP BY user_key
