WITH counts AS (
    SELECT 'sales_agents' AS table_name,
           MAP {'not_null(agent_id)': count(*) - count(agent_id),
                'not_null(first_name)': count(*) - count(first_name),
                'not_null(last_name)': count(*) - count(last_name),
                'not_null(user_name)': count(*) - count(user_name),
                'not_null(credential)': count(*) - count(credential),
                'width(first_name)': count(*) FILTER (length(rtrim(first_name, ' ')) > 100),
                'width(last_name)': count(*) FILTER (length(rtrim(last_name, ' ')) > 100),
                'width(user_name)': count(*) FILTER (length(rtrim(user_name, ' ')) > 128),
                'width(credential)': count(*) FILTER (length(rtrim(credential, ' ')) > 100),
                'primary_key': count(*) FILTER (key_holders > 1),
                'unique(user_name)': count(*) FILTER (name_holders > 1)} AS by_rule
    FROM (SELECT *, count(*) OVER (PARTITION BY agent_id) AS key_holders,
                 count(*) OVER (PARTITION BY lower(rtrim(user_name, ' '))) AS name_holders
          FROM sales_agents)
    UNION ALL
    SELECT 'products',
           MAP {'not_null(product_id)': count(*) - count(product_id),
                'not_null(sku)': count(*) - count(sku),
                'not_null(product_name)': count(*) - count(product_name),
                'not_null(list_price)': count(*) - count(list_price),
                'width(sku)': count(*) FILTER (length(rtrim(sku, ' ')) > 30),
                'width(product_name)': count(*) FILTER (length(rtrim(product_name, ' ')) > 100),
                'width(color)': count(*) FILTER (length(rtrim(color, ' ')) > 100),
                'width(product_size)': count(*) FILTER (length(rtrim(product_size, ' ')) > 30),
                'primary_key': count(*) FILTER (key_holders > 1),
                'unique(sku)': count(*) FILTER (sku_holders > 1)}
    FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS key_holders,
                 count(*) OVER (PARTITION BY lower(rtrim(sku, ' '))) AS sku_holders
          FROM products)
    UNION ALL
    SELECT 'sales_targets',
           MAP {'not_null(agent_id)': count(*) - count(agent_id),
                'not_null(target_year)': count(*) - count(target_year),
                'not_null(target_amount)': count(*) - count(target_amount),
                'check(starts_on_new_year)': count(*) FILTER (dayofyear(target_year) <> 1),
                'primary_key': count(*) FILTER (key_holders > 1),
                'foreign_key(agent_id)': count(agent_id) - count(user_name)}
    FROM (SELECT *, count(*) OVER (PARTITION BY agent_id, target_year) AS key_holders
          FROM sales_targets)
    LEFT JOIN sales_agents USING (agent_id)
    UNION ALL
    SELECT 'agent_sales',
           MAP {'not_null(sale_ts)': count(*) - count(sale_ts),
                'not_null(agent_id)': count(*) - count(agent_id),
                'not_null(product_id)': count(*) - count(product_id),
                'not_null(quantity)': count(*) - count(quantity),
                'not_null(unit_price)': count(*) - count(unit_price),
                'check(whole_milliseconds)': count(*) FILTER (microsecond(sale_ts) % 1000 <> 0),
                'primary_key': count(*) FILTER (key_holders > 1),
                'foreign_key(agent_id)': count(agent_id) - count(user_name),
                'foreign_key(product_id)': count(product_id) - count(sku)}
    FROM (SELECT *, count(*) OVER (PARTITION BY sale_ts, agent_id, product_id) AS key_holders
          FROM agent_sales)
    LEFT JOIN sales_agents USING (agent_id)
    LEFT JOIN products USING (product_id)
)
SELECT table_name, unnest(map_keys(by_rule)) AS rule, unnest(map_values(by_rule)) AS violating_rows
FROM counts
