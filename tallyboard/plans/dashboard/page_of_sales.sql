SELECT row_number() OVER (ORDER BY sale_ts DESC, agent_id, product_id) AS row_no, *
FROM agent_sales
QUALIFY row_no - count(*) OVER () // 2 BETWEEN 1 AND 500
