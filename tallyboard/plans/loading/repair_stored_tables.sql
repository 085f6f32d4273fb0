WITH agent_faults AS (
    SELECT *, CASE
        WHEN agent_id || first_name || last_name || user_name || credential IS NULL
            THEN 'missing_value'
        WHEN length(rtrim(first_name, ' ')) > 100 OR length(rtrim(last_name, ' ')) > 100
            OR length(rtrim(user_name, ' ')) > 128 OR length(rtrim(credential, ' ')) > 100
            THEN 'too_long' END AS fault
    FROM sales_agents
), agent_keys AS (
    SELECT *, coalesce(fault, if(row_number() OVER same_key > 1, 'repeated_key', NULL)) AS breach
    FROM agent_faults
    WINDOW same_key AS (
        PARTITION BY fault, agent_id ORDER BY first_name, last_name, user_name, credential)
), agent_outcomes AS (
    SELECT *, coalesce(breach, if(row_number() OVER same_name > 1, 'taken_name', 'kept')) AS outcome
    FROM agent_keys
    WINDOW same_name AS (PARTITION BY breach, lower(rtrim(user_name, ' ')) ORDER BY agent_id)
), product_faults AS (
    SELECT *, CASE
        WHEN product_id || sku || product_name || list_price IS NULL THEN 'missing_value'
        WHEN length(rtrim(sku, ' ')) > 30 OR length(rtrim(product_name, ' ')) > 100
            OR length(rtrim(color, ' ')) > 100 OR length(rtrim(product_size, ' ')) > 30
            THEN 'too_long' END AS fault
    FROM products
), product_keys AS (
    SELECT *, coalesce(fault, if(row_number() OVER same_key > 1, 'repeated_key', NULL)) AS breach
    FROM product_faults
    WINDOW same_key AS (
        PARTITION BY fault, product_id
        ORDER BY sku, product_name, color NULLS FIRST, product_size NULLS FIRST, list_price)
), product_outcomes AS (
    SELECT *, coalesce(breach, if(row_number() OVER same_name > 1, 'taken_name', 'kept')) AS outcome
    FROM product_keys
    WINDOW same_name AS (PARTITION BY breach, lower(rtrim(sku, ' ')) ORDER BY product_id)
), kept_agents AS (SELECT agent_id FROM agent_outcomes WHERE outcome = 'kept'),
kept_products AS (SELECT product_id FROM product_outcomes WHERE outcome = 'kept'),
child_faults AS (
    SELECT 'sales_targets' AS table_name, concat_ws(' ', agent_id, target_year) AS row_key, CASE
        WHEN agent_id IS NULL OR target_year IS NULL OR target_amount IS NULL THEN 'missing_value'
        WHEN dayofyear(target_year) <> 1 THEN 'failed_check'
        WHEN agent_id NOT IN (FROM kept_agents) THEN 'unknown_parent' END AS fault
    FROM sales_targets
    UNION ALL
    SELECT 'agent_sales', concat_ws(' ', sale_ts, agent_id, product_id), CASE
        WHEN sale_ts IS NULL OR agent_id IS NULL OR product_id IS NULL OR quantity IS NULL
            OR unit_price IS NULL THEN 'missing_value'
        WHEN microsecond(sale_ts) % 1000 <> 0 THEN 'failed_check'
        WHEN agent_id NOT IN (FROM kept_agents) OR product_id NOT IN (FROM kept_products)
            THEN 'unknown_parent' END
    FROM agent_sales
), outcomes AS (
    SELECT 'sales_agents' AS table_name, outcome FROM agent_outcomes
    UNION ALL
    SELECT 'products', outcome FROM product_outcomes
    UNION ALL
    SELECT table_name, coalesce(fault, if(row_number() OVER same_key > 1, 'repeated_key', 'kept'))
    FROM child_faults WINDOW same_key AS (PARTITION BY table_name, fault, row_key)
)
SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
