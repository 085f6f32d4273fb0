WITH labelled AS (
    SELECT *, unnest([strftime(sale_ts, '%Y-%m'), strftime(sale_ts, '%Y-Q') || quarter(sale_ts),
                      strftime(sale_ts, '%Y'), 'all']) AS period_label
    FROM ${listed_sales}
)
SELECT period_label, count(*) AS sale_count, count(DISTINCT agent_id) AS agent_count,
       count(DISTINCT (agent_id, sale_ts)) AS basket_count, sum(net_amount) AS sales,
       100 * sum(list_amount - net_amount)::DOUBLE / nullif(sum(list_amount), 0) AS discount_percent
FROM labelled
GROUP BY period_label
