-- Where the keyed rows in the tables "backup_rows" and "current_rows" differ.
SELECT table_name, row_key,
       CASE WHEN o.texts IS NULL THEN 'inserted'
            WHEN n.texts IS NULL THEN 'deleted'
            ELSE 'updated' END AS difference,
       CASE WHEN difference = 'updated' THEN array_to_string(
           list_filter(o.labels, lambda label, i: o.texts[i] IS DISTINCT FROM n.texts[i]), ',')
       END AS changed_columns,
       o.amount AS old_amount, n.amount AS new_amount
FROM backup_rows o FULL JOIN current_rows n USING (table_name, row_key)
WHERE o.texts IS DISTINCT FROM n.texts
