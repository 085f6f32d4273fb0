WITH members AS (
    SELECT *, date_trunc('quarter', min(sale_ts) OVER (PARTITION BY agent_id))::DATE AS cohort_start
    FROM ${sale_amounts}
    WHERE quantity > 0
), sizes AS (
    SELECT cohort_start, count(DISTINCT agent_id) AS cohort_size FROM members GROUP BY cohort_start
), activity AS (
    SELECT cohort_start, date_diff('quarter', cohort_start, sale_ts)::INT AS quarters_since,
           cohort_size, count(DISTINCT agent_id) AS active_agents, sum(net_amount) AS sales
    FROM members JOIN sizes USING (cohort_start)
    GROUP BY ALL
)
SELECT *, active_agents / cohort_size AS active_share FROM activity
