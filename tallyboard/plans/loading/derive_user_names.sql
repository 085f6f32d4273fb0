SELECT line_id, first_name, last_name,
       count(first_name) OVER (PARTITION BY lower(rtrim(first_name, ' '))) AS namesakes,
       lower(CASE WHEN namesakes = 1 THEN first_name ELSE first_name || '.' || last_name END)
           AS user_name
FROM agent_roster
