WITH windows AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, requested_at)
                  - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start
    FROM ${sign_in_attempts}
    WHERE client_addr IS NOT NULL
)
SELECT client_addr, window_start, count(*) - count(agent_id) AS refused_count,
       count(agent_id) AS accepted_count,
       count(DISTINCT user_key) FILTER (agent_id IS NULL) AS name_count
FROM windows
GROUP BY ALL
HAVING refused_count >= 10
