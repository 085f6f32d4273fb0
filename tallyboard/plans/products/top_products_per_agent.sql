WITH sold AS (
    SELECT agent_id, sale_year, product_id, product_name, sum(net_amount) AS sales
    FROM ${listed_sales}
    GROUP BY ALL
)
SELECT agent_id, sale_year,
       (row_number() OVER (agent_year ORDER BY sales DESC, product_id))::INT AS rank_no,
       product_id, product_name, sales,
       CASE WHEN sum(sales) OVER agent_year > 0 THEN sales::DOUBLE / sum(sales) OVER agent_year END
           AS share
FROM sold
WINDOW agent_year AS (PARTITION BY agent_id, sale_year)
QUALIFY rank_no <= 3
