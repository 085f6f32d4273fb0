WITH catalogue AS (
    SELECT product_id, sum(net_amount) AS sales
    FROM products LEFT JOIN ${sale_amounts} USING (product_id)
    GROUP BY product_id
), ranked AS (
    SELECT product_id, row_number() OVER best_first AS rank_no,
           sum(sales) OVER best_first AS so_far, sum(sales) OVER () AS total
    FROM catalogue
    WHERE sales > 0
    WINDOW best_first AS (ORDER BY sales DESC, product_id)
)
SELECT product_id, sales, rank_no, so_far::DOUBLE / total AS cumulative_share,
       CASE WHEN sales IS NULL THEN 'unsold'
            WHEN sales <= 0 THEN 'no_revenue'
            WHEN 100 * (so_far - sales) < 80 * total THEN 'A'
            WHEN 100 * (so_far - sales) < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM catalogue LEFT JOIN ranked USING (product_id)
