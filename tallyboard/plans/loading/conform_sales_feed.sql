SELECT line_id, sale_ts, time_text IS NOT DISTINCT FROM '' AS defaulted, quantity, unit_price,
       concat_ws(',',
                 CASE WHEN time_text IS NOT NULL AND sale_ts IS NULL THEN 'sale_ts' END,
                 CASE WHEN quantity_text IS NOT NULL AND quantity IS NULL THEN 'quantity' END,
                 CASE WHEN price_text IS NOT NULL AND unit_price IS NULL THEN 'unit_price' END)
           AS bad_columns
FROM ${till_lines}
