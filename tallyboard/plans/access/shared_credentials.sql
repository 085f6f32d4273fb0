WITH guesses AS (
    SELECT credential, count(*) AS guess_count
    FROM ${sign_in_attempts} SEMI JOIN ${agents_by_name} USING (user_key)
    WHERE agent_id IS NULL
    GROUP BY credential
)
SELECT agent_id, min(agent_id) OVER holders AS first_agent_id,
       count(*) OVER holders AS account_count,
       coalesce(g.guess_count, 0) AS guess_count
FROM sales_agents LEFT JOIN guesses g USING (credential)
WINDOW holders AS (PARTITION BY credential)
QUALIFY account_count > 1 OR g.guess_count > 0
