SELECT sale_ts, s.agent_id, product_id, sku, sale_year,
       net_amount::DECIMAL(25, 4) AS net_amount, list_amount::DECIMAL(25, 4) AS list_amount,
       from_date
FROM ${listed_sales} s
LEFT JOIN ${target_periods} t
    ON t.agent_id = s.agent_id AND sale_ts >= from_date AND sale_ts < to_date
