-- Each agent's tile values, by the name of their slot.
SELECT agent_id, status,
       MAP {'Year': tile_year::VARCHAR, 'PrevYear': prev_year::VARCHAR, 'Sales': sales_text,
            'PrevSales': prev_sales_text, 'SalesTarget': target_text, 'Discount': discount_text,
            'Status': status} AS tile_values
FROM ${dashboard_tiles}
