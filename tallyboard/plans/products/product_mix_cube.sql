SELECT if(grouping(sale_year) = 0, 'y', '-') || if(grouping(color) = 0, 'c', '-')
           || if(grouping(product_size) = 0, 's', '-') AS grouped_by,
       sale_year, color, product_size, sum(quantity) AS quantity, sum(net_amount) AS sales,
       100 * sum(list_amount - net_amount)::DOUBLE / nullif(sum(list_amount), 0) AS discount_percent
FROM (
    SELECT * REPLACE (lower(rtrim(color, ' ')) AS color,
                      lower(rtrim(product_size, ' ')) AS product_size)
    FROM ${listed_sales}
)
GROUP BY CUBE (sale_year, color, product_size)
HAVING count(*) > 0
