WITH pages AS (
    SELECT agent_id, (line_no - 1) // 1000 + 1 AS page_no, count(*) AS line_count,
           string_agg(
               '<tr><td>' || sale_ts::DATE || '</td><td>'
               || replace(replace(replace(product_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
               || '</td><td class="number">' || round(quantity, 1)
               || '</td><td class="number">' || unit_price || '</td></tr>',
               '' ORDER BY line_no) AS details
    FROM ${sales_details}
    GROUP BY ALL
)
SELECT agent_id, coalesce(page_no, 1)::INT AS page_no, coalesce(line_count, 0)::INT AS line_count,
       array_to_string(list_transform(texts, lambda piece, i: concat(
           piece, CASE slots[i] WHEN 'SalesDetails' THEN details ELSE tile_values[slots[i]] END
       )), '') AS document
FROM (SELECT *, 'statement' AS template_name FROM ${tile_slots})
LEFT JOIN pages USING (agent_id)
LEFT JOIN ${template_pieces} USING (template_name)
