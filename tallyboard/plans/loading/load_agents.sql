WITH screened AS (
    SELECT *,
           CASE WHEN first_name IS NULL OR last_name IS NULL THEN 'missing'
                WHEN length(rtrim(first_name, ' ')) > 100 OR length(rtrim(last_name, ' ')) > 100
                    OR length(rtrim(user_name, ' ')) > 128 THEN 'too_long' END AS fault
    FROM ${derive_user_names}
), judged AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN line_id > min(line_id) OVER (PARTITION BY fault, rtrim(user_name, ' '))
                    THEN 'duplicate'
                ELSE 'loaded' END AS outcome
    FROM screened
)
SELECT line_id, outcome,
       CASE WHEN outcome = 'loaded'
            THEN 999 + row_number() OVER (PARTITION BY outcome ORDER BY line_id) END AS agent_id,
       user_name
FROM judged
