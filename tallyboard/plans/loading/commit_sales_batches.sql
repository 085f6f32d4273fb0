WITH RECURSIVE lines AS MATERIALIZED ${till_lines},
batches AS MATERIALIZED (
    SELECT batch_id, count(*) AS line_count,
           CASE WHEN count(l.fault) > 0 THEN 'bad_line'
                WHEN count(DISTINCT (sale_ts, agent_id, product_id)) < count(*) THEN 'repeats_key'
                WHEN count(s.quantity) > 0 THEN 'key_stored' END AS refusal
    FROM lines l LEFT JOIN agent_sales s USING (sale_ts, agent_id, product_id)
    GROUP BY batch_id
), claims AS (
    SELECT * FROM lines JOIN batches USING (batch_id) WHERE refusal IS NULL
), rivalries AS MATERIALIZED (
    SELECT b.batch_id, list(DISTINCT a.batch_id) AS earlier_rivals,
           row_number() OVER (ORDER BY b.batch_id) AS turn
    FROM claims a JOIN claims b USING (sale_ts, agent_id, product_id)
    WHERE a.batch_id < b.batch_id
    GROUP BY b.batch_id
), turns AS (
    SELECT 0::BIGINT AS turn, []::BIGINT[] AS beaten
    UNION ALL
    SELECT r.turn, CASE WHEN list_has_all(beaten, earlier_rivals) THEN beaten
                        ELSE list_append(beaten, batch_id) END
    FROM turns t JOIN rivalries r ON r.turn = t.turn + 1
), judged AS (
    SELECT batch_id, line_count,
           CASE WHEN refusal IS NOT NULL THEN refusal
                WHEN batch_id IN (SELECT unnest(arg_max(beaten, turn)) FROM turns)
                    THEN 'key_committed'
                ELSE 'committed' END AS outcome
    FROM batches
)
SELECT *, CASE WHEN outcome = 'committed' THEN line_count ELSE 0 END AS rows_written FROM judged
