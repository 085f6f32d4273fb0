-- Without a stored dashboard, only the changes that wait to be applied make figures out of date.
SELECT agent_id, 'sale_corrections' AS table_name FROM ${final_changes}
UNION
SELECT agent_id, 'target_feed' FROM ${target_lines} WHERE fault IS NULL
