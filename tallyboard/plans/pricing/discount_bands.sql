WITH bands AS (
    SELECT agent_id, sale_year,
           CASE WHEN list_price <= 0 THEN 'no_list_price'
                WHEN unit_price > list_price THEN 'surcharge'
                WHEN unit_price = list_price THEN 'list_price'
                WHEN unit_price >= 0.95 * list_price THEN 'up_to_5'
                WHEN unit_price >= 0.9 * list_price THEN 'up_to_10'
                ELSE 'over_10' END AS band,
           count(*) AS sale_count, sum(list_amount - net_amount) AS given_away
    FROM ${listed_sales}
    WHERE quantity > 0
    GROUP BY ALL
)
SELECT *, sale_count / sum(sale_count) OVER (PARTITION BY agent_id, sale_year) AS share FROM bands
