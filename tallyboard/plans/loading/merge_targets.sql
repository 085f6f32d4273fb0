WITH revisions AS (
    SELECT agent_id, target_year, arg_max(amount, line_id) AS amount
    FROM ${target_lines}
    WHERE fault IS NULL
    GROUP BY ALL
)
SELECT agent_id, target_year, coalesce(amount, t.target_amount) AS target_amount,
       t.target_amount AS old_amount,
       CASE WHEN old_amount IS NULL THEN 'inserted'
            WHEN amount <> old_amount THEN 'updated'
            ELSE 'unchanged' END AS merge_result
FROM sales_targets t FULL JOIN revisions USING (agent_id, target_year)
