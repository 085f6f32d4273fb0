SELECT request_id,
       CASE WHEN v.user_key IS NULL THEN 'anonymous'
            WHEN a.agent_id IS NULL THEN 'unknown_user'
            WHEN from_date IS NULL THEN 'no_period'
            ELSE 'ok' END AS outcome,
       a.agent_id,
       (count(from_date) OVER (PARTITION BY request_id))::INT AS matched_periods,
       from_date, target_amount, sales, sales_prev_year, discount_percent
FROM ${page_views} v
LEFT JOIN ${agents_by_name} a ON a.user_key = v.user_key
LEFT JOIN ${sales_dashboard} d
    ON d.agent_id = a.agent_id AND requested_at BETWEEN from_date AND to_date
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY from_date DESC) = 1
