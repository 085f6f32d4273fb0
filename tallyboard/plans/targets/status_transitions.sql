WITH moves AS (
    SELECT *, lag(status, 1, 'none') OVER (PARTITION BY agent_id ORDER BY from_date) AS prev_status
    FROM ${target_status}
)
SELECT from_date, prev_status, status, count(*) AS agent_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_date, prev_status) AS share
FROM moves
GROUP BY from_date, prev_status, status
