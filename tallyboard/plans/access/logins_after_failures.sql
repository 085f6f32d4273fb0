WITH attempts AS ${sign_in_attempts}
SELECT a.request_id, a.requested_at, a.agent_id, count(*) AS failure_count,
       count(DISTINCT f.client_addr) AS address_count, min(f.requested_at) AS first_failure_at
FROM attempts a
JOIN attempts f
    ON f.user_key = a.user_key
    AND f.requested_at >= a.requested_at - INTERVAL 10 MINUTE AND f.requested_at < a.requested_at
WHERE a.agent_id IS NOT NULL AND f.agent_id IS NULL
GROUP BY ALL
HAVING count(*) >= 5
