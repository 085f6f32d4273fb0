WITH planned AS (
    SELECT agent_id, min(target_year) AS first_target, list(year(target_year)) AS target_years
    FROM sales_targets
    GROUP BY agent_id
)
SELECT agent_id,
       CASE WHEN first_target IS NULL THEN 'no_target'
            WHEN sale_ts < first_target THEN 'before_first_target'
            WHEN sale_ts >= DATE '2099-12-31' THEN 'after_end'
            WHEN list_contains(target_years, sale_year) THEN 'own_year'
            ELSE 'carried' END AS coverage,
       count(*) AS sale_count, sum(net_amount) AS amount,
       min(sale_ts) AS first_ts, max(sale_ts) AS last_ts
FROM ${sale_amounts} LEFT JOIN planned USING (agent_id)
GROUP BY ALL
