-- Each owner's live and archived rows, if all up to the day in the one-row table "cutoff" is archived,
-- beside the sales and targets that the table "archived_before" lists.
WITH children AS (
    SELECT c.* REPLACE (c.moves OR a.table_name IS NOT NULL AS moves)
    FROM ${dated_rows} c
    LEFT JOIN archived_before a
        ON (a.table_name, a.agent_id, a.dated) = (c.table_name, c.agent_id, c.dated)
            AND a.product_id IS NOT DISTINCT FROM c.product_id
), placed AS (
    SELECT table_name, agent_id AS owner_id, moves, net_amount FROM children
    UNION ALL
    SELECT 'sales_agents', agent_id, coalesce(bool_and(moves), false), NULL
    FROM sales_agents LEFT JOIN children USING (agent_id)
    GROUP BY agent_id
    UNION ALL
    SELECT 'products', product_id, coalesce(bool_and(moves), false), NULL
    FROM products LEFT JOIN children USING (product_id)
    GROUP BY product_id
)
SELECT table_name, owner_id,
       count(*) FILTER (NOT moves) AS live_rows, count(*) FILTER (moves) AS archived_rows,
       sum(net_amount * (NOT moves)::INT) AS live_sales, sum(net_amount * moves::INT) AS archived_sales
FROM placed
GROUP BY ALL
