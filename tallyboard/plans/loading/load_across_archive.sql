-- Archived rows count as stored, so the loads see the given tables whole. Each level of nesting
-- lets a changed table stand in for the stored one.
WITH archived_before AS MATERIALIZED (
    WITH cutoff AS (SELECT DATE '2024-01-01') FROM ${dated_rows} WHERE moves
), retired AS MATERIALIZED (
    SELECT table_name, owner_id FROM ${archive_closed_periods} WHERE archived_rows > 0
), agents AS MATERIALIZED (
    SELECT agent_id, user_name FROM sales_agents
    UNION ALL
    SELECT agent_id, user_name FROM ${onboard_agents} WHERE outcome = 'added'
), catalogue AS MATERIALIZED ${upsert_products}
FROM (
    WITH sales_agents AS (FROM agents), products AS (FROM catalogue), new_targets AS MATERIALIZED (
        SELECT * EXCLUDE (line_id, outcome) FROM ${load_targets} WHERE outcome = 'loaded'
    ), new_sales AS MATERIALIZED (
        SELECT * EXCLUDE (line_id, outcome) FROM ${load_sales} WHERE outcome = 'loaded'
    ), targets AS (FROM sales_targets UNION ALL FROM new_targets),
    sales AS (FROM agent_sales UNION ALL FROM new_sales),
    parents AS (
        SELECT 'sales_agents' AS table_name, agent_id AS owner_id, user_name AS unique_name,
               agent_id IN (SELECT t.agent_id FROM new_targets t)
                   OR agent_id IN (SELECT s.agent_id FROM new_sales s) AS is_needed
        FROM agents
        UNION ALL
        SELECT 'products', product_id, sku,
               merge_result = 'updated' OR product_id IN (SELECT s.product_id FROM new_sales s)
        FROM catalogue
    )
    FROM (
        WITH cutoff AS (SELECT DATE '2025-01-01'),
        agent_sales AS (FROM sales), sales_targets AS (FROM targets)
        SELECT table_name, owner_id, unique_name,
               coalesce(is_needed, false) AND retired.owner_id IS NOT NULL AS restored,
               live_rows, archived_rows, live_sales, archived_sales
        FROM ${rows_by_side}
        LEFT JOIN parents USING (table_name, owner_id)
        LEFT JOIN retired USING (table_name, owner_id)
    )
)
