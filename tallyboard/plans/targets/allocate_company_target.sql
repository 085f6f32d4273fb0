-- The factor is found by halving the range of its logarithm.
WITH RECURSIVE agents AS MATERIALIZED (
    SELECT t.agent_id, target_amount AS old_target, greatest(sum(net_amount), 0) AS sales
    FROM sales_targets t
    LEFT JOIN ${sale_amounts} s ON s.agent_id = t.agent_id AND sale_year = 2025
    WHERE target_year = DATE '2025-01-01' AND target_amount > 0
    GROUP BY ALL
), search AS (
    SELECT 0::DOUBLE AS exponent, 64::DOUBLE AS stride
    UNION ALL
    SELECT exponent + stride * (
               SELECT sign(sum(1.05 * old_target
                   - least(greatest(exp(exponent) * sales, 0.9 * old_target), 1.25 * old_target)))
               FROM agents),
           stride / 2
    FROM search
    WHERE stride > 1e-16
)
SELECT *,
       least(greatest((SELECT exp(arg_min(exponent, stride)) FROM search) * sales,
                      0.9 * old_target), 1.25 * old_target) AS new_target
FROM agents
