-- Every sale with its exact amount.
SELECT *, year(sale_ts)::INT AS sale_year, quantity::DECIMAL(20, 2) * unit_price AS net_amount
FROM agent_sales
