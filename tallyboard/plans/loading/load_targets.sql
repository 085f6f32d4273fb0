SELECT line_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN t.target_amount IS NOT NULL
                OR line_id > min(line_id) OVER (PARTITION BY fault, agent_id, target_year)
                THEN 'duplicate'
            ELSE 'loaded' END AS outcome,
       agent_id, target_year,
       CASE WHEN outcome = 'loaded' THEN amount END AS target_amount
FROM ${target_lines} LEFT JOIN sales_targets t USING (agent_id, target_year)
