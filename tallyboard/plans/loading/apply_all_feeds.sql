-- Each level of nesting lets a changed table stand in for the stored one.
WITH agents AS MATERIALIZED (
    FROM sales_agents
    UNION ALL BY NAME
    SELECT agent_id, first_name, last_name, user_name
    FROM ${onboard_agents} JOIN agent_roster USING (line_id)
    WHERE outcome = 'added'
), catalogue AS MATERIALIZED (
    SELECT * EXCLUDE (merge_result) FROM ${upsert_products}
)
FROM (
    WITH sales_agents AS (FROM agents), products AS (FROM catalogue), targets AS MATERIALIZED (
        SELECT agent_id, target_year, target_amount FROM ${merge_targets}
    ), loaded AS MATERIALIZED (
        FROM agent_sales
        UNION ALL
        SELECT * EXCLUDE (line_id, outcome) FROM ${load_sales} WHERE outcome = 'loaded'
    )
    FROM (
        WITH agent_sales AS (FROM loaded), corrected AS MATERIALIZED (
            SELECT * EXCLUDE (origin) FROM ${apply_sale_corrections}
        )
        FROM (
            WITH agent_sales AS (FROM corrected), sales_targets AS (FROM targets)
            SELECT f.agent_id, user_name, from_date, to_date, target_amount,
                   count(sale_ts) AS sale_count, sales, sales_prev_year, discount_percent
            FROM ${period_figures} f
            LEFT JOIN ${listed_sales} s
                ON s.agent_id = f.agent_id AND sale_ts >= from_date AND sale_ts < to_date
            GROUP BY ALL
        )
    )
)
