WITH counted AS (
    SELECT *,
           count(*) OVER (PARTITION BY lower(rtrim(first_name, ' '))) > 1
               OR lower(rtrim(first_name, ' '))
                   IN (SELECT lower(rtrim(a.first_name, ' ')) FROM sales_agents a) AS is_shared
    FROM agent_roster
), screened AS (
    SELECT line_id,
           lower(CASE WHEN is_shared OR last_name IS NULL THEN first_name || '.' || last_name
                      ELSE first_name END) AS user_name,
           rtrim(user_name, ' ') AS user_key,
           CASE WHEN user_name IS NULL THEN 'missing'
                WHEN length(rtrim(first_name, ' ')) > 100 OR length(rtrim(last_name, ' ')) > 100
                    OR length(user_key) > 128 THEN 'too_long' END AS fault
    FROM counted
), judged AS (
    SELECT line_id, user_name,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN agent_id IS NOT NULL THEN 'taken'
                WHEN line_id > min(line_id) OVER (PARTITION BY fault, user_key) THEN 'duplicate'
                ELSE 'added' END AS outcome
    FROM screened LEFT JOIN ${agents_by_name} USING (user_key)
)
SELECT line_id, outcome,
       CASE WHEN outcome = 'added'
            THEN (SELECT coalesce(max(a.agent_id), 999) FROM sales_agents a)
                + row_number() OVER (PARTITION BY outcome ORDER BY line_id) END AS agent_id,
       user_name
FROM judged
