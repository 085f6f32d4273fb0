-- Each sign-in request once, with the agent it was accepted as, if any.
SELECT request_id, requested_at, client_addr, lower(rtrim(r.user_name, ' ')) AS user_key,
       r.credential, min(a.agent_id) AS agent_id
FROM login_requests r
LEFT JOIN sales_agents a
    ON lower(rtrim(a.user_name, ' ')) = lower(rtrim(r.user_name, ' '))
    AND a.credential = r.credential
GROUP BY ALL
