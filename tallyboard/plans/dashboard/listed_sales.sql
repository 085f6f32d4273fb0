-- The sales of known products, with their amounts at the price charged and at the list price.
SELECT *, quantity::DECIMAL(20, 2) * list_price AS list_amount
FROM ${sale_amounts} JOIN products USING (product_id)
