WITH busiest AS (
    SELECT lower(rtrim(user_name, ' ')) AS user_key
    FROM agent_sales JOIN sales_agents USING (agent_id)
    GROUP BY agent_id, user_name
    ORDER BY count(*) DESC, agent_id
    LIMIT 1
), signed_in AS (
    SELECT agent_id FROM ${agents_by_name} JOIN busiest USING (user_key)
)
SELECT 1 AS result_set, 1::BIGINT AS row_no, agent_id,
       from_date, target_amount, sales, sales_prev_year, discount_percent
FROM ${closing_dashboard} JOIN signed_in USING (agent_id)
UNION ALL BY NAME
SELECT 2 AS result_set, line_no AS row_no, agent_id, sale_ts, product_name, quantity, unit_price
FROM ${sales_details} JOIN signed_in USING (agent_id)
