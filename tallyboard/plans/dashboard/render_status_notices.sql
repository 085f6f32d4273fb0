WITH recipients AS (
    SELECT agent_id, tile_values, 'notice_' || status AS template_name,
           replace(replace(replace(first_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
               AS first_text,
           replace(replace(replace(last_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
               AS last_text
    FROM ${tile_slots} JOIN sales_agents USING (agent_id)
)
SELECT agent_id, template_name,
       array_to_string(list_transform(texts, lambda piece, i: concat(
           piece, CASE slots[i] WHEN 'FirstName' THEN first_text
                                WHEN 'LastName' THEN last_text
                                ELSE tile_values[slots[i]] END
       )), '') AS notice
FROM recipients LEFT JOIN ${template_pieces} USING (template_name)
