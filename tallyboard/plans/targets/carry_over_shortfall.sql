WITH RECURSIVE periods AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY from_date) AS period_no
    FROM ${target_status}
), carries AS (
    SELECT agent_id, period_no, 0::DECIMAL(38, 4) AS carried_in FROM periods WHERE period_no = 1
    UNION ALL
    SELECT n.agent_id, n.period_no,
           greatest(least(p.target_amount + carried_in - p.sales, 0.5 * n.target_amount), 0)
    FROM carries c
    JOIN periods p USING (agent_id, period_no)
    JOIN periods n ON n.agent_id = c.agent_id AND n.period_no = c.period_no + 1
)
SELECT agent_id, from_date, carried_in, target_amount + carried_in AS due_amount,
       greatest(due_amount - sales, 0) AS shortfall,
       CASE WHEN 10 * sales < 9 * due_amount THEN 'red'
            WHEN sales >= due_amount THEN 'green'
            ELSE 'orange' END AS status
FROM periods JOIN carries USING (agent_id, period_no)
