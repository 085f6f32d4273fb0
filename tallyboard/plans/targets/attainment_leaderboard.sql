WITH scaled AS (
    SELECT *, (sales * 10000)::HUGEINT AS part, (target_amount * 10000)::HUGEINT AS whole
    FROM ${target_status}
    WHERE target_amount > 0
), entries AS (
    SELECT from_date, agent_id,
           (sign(part) * ((20000 * abs(part) + whole) // (2 * whole)))::DECIMAL(35, 0) * 0.01
               AS attainment_percent
    FROM scaled
)
SELECT *,
       rank() OVER (PARTITION BY from_date ORDER BY attainment_percent DESC) AS rank_no,
       count(*) OVER (PARTITION BY from_date) AS field_size,
       (1 + 10 * (rank_no - 1) // field_size)::INT AS decile
FROM entries
