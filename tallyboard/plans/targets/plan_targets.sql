SELECT agent_id,
       unnest([DATE '2024-01-01', DATE '2025-01-01', DATE '2026-01-01']) AS target_year,
       unnest([45351, 47619, 50000])::DECIMAL(12, 2) AS target_amount
FROM sales_agents
