WITH priced AS (
    SELECT s.*, price, quantity::DECIMAL(20, 2) * coalesce(price, list_price) AS amount_then
    FROM ${listed_sales} s
    ASOF LEFT JOIN ${announced_prices} p
        ON lower(rtrim(s.sku, ' ')) = p.sku_key AND s.sale_ts >= p.effective_at
)
SELECT agent_id, sale_year, count(*) AS sale_count, count(*) - count(price) AS fallback_count,
       sum(net_amount) AS sales,
       100 * sum(amount_then - net_amount)::DOUBLE / nullif(sum(amount_then), 0) AS discount_then,
       100 * sum(list_amount - net_amount)::DOUBLE / nullif(sum(list_amount), 0) AS discount_now
FROM priced
GROUP BY agent_id, sale_year
