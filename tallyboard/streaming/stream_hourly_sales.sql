WITH lines AS (
    SELECT date_trunc('hour', sale_ts) AS hour_start,
           quantity::DECIMAL(20, 2) * unit_price AS amount,
           received_at > sale_ts + INTERVAL 24 HOUR AS is_late
    FROM ${till_lines}
    WHERE sale_ts IS NOT NULL AND amount IS NOT NULL
)
SELECT hour_start, count(*) AS line_count, sum(amount) AS sales,
       count(*) FILTER (is_late) AS late_count,
       coalesce(sum(amount) FILTER (is_late), 0) AS late_sales
FROM lines
GROUP BY hour_start
