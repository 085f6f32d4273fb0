WITH marked AS (
    SELECT *, coalesce(sale_ts > lag(sale_ts) OVER alike + INTERVAL 5 SECOND, true) AS starts_run
    FROM ${sale_amounts}
    WINDOW alike AS (PARTITION BY agent_id, product_id, quantity, unit_price ORDER BY sale_ts)
), runs AS (
    SELECT *, sum(starts_run::INT) OVER alike AS run_no
    FROM marked
    WINDOW alike AS (PARTITION BY agent_id, product_id, quantity, unit_price ORDER BY sale_ts)
)
SELECT sale_ts, agent_id, product_id, min(sale_ts) OVER run AS first_ts,
       row_number() OVER run - 1 AS repeat_no, net_amount::DECIMAL(25, 4) AS amount
FROM runs
WINDOW run AS (PARTITION BY agent_id, product_id, quantity, unit_price, run_no ORDER BY sale_ts)
QUALIFY repeat_no > 0
