-- Each page view once, with its user name in the form in which names compare.
SELECT DISTINCT request_id, requested_at, client_addr, lower(rtrim(user_name, ' ')) AS user_key
FROM dashboard_requests
