-- Each agent's period in force when the reporting year closes.
SELECT *
FROM ${period_figures}
WHERE TIMESTAMP '2025-12-31 12:00:00' BETWEEN from_date AND to_date
QUALIFY from_date = max(from_date) OVER (PARTITION BY agent_id)
