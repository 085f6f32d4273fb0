WITH RECURSIVE items AS MATERIALIZED (
    SELECT agent_id, sale_ts, product_id FROM agent_sales WHERE quantity > 0
), occurrences AS (
    SELECT agent_id, sale_ts, [product_id] AS members FROM items
    UNION ALL
    SELECT agent_id, sale_ts, list_append(members, product_id)
    FROM occurrences JOIN items USING (agent_id, sale_ts)
    WHERE product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= 10
)
SELECT array_to_string(members, ',') AS product_ids, len(members)::INT AS bundle_size,
       count(*) AS basket_count
FROM occurrences
WHERE len(members) >= 3
GROUP BY members
