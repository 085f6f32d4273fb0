WITH hostile AS (
    SELECT client_addr FROM login_requests JOIN ${flag_tampered_logins} USING (request_id)
    WHERE verdict = 'tampered'
    UNION
    SELECT client_addr FROM ${stream_failed_login_bursts}
), requests AS (
    SELECT DISTINCT 'sign-in' AS kind, request_id, requested_at, client_addr, r.user_name,
           accepted AS is_entry, agent_id AS accepted_as
    FROM login_requests r JOIN ${match_accounts} USING (request_id)
    UNION
    SELECT 'view', request_id, requested_at, client_addr, user_name, true, NULL FROM dashboard_requests
), aimed AS (
    SELECT coalesce(accepted_as, agent_id) AS agent_id, requested_at, is_entry
    FROM requests
    SEMI JOIN hostile USING (client_addr)
    JOIN ${agents_by_name} ON user_key = lower(rtrim(user_name, ' '))
), accounts AS (
    SELECT agent_id, credential,
           count(*) FILTER (is_entry) AS entry_count, count(*) FILTER (NOT is_entry) AS attempt_count,
           min(requested_at) FILTER (is_entry) AS first_entry_at,
           max(requested_at) FILTER (is_entry) AS last_entry_at
    FROM sales_agents LEFT JOIN aimed USING (agent_id)
    GROUP BY ALL
)
SELECT agent_id,
       CASE WHEN entry_count > 0 THEN 'entered'
            WHEN max(entry_count) OVER (PARTITION BY credential) > 0 THEN 'same_credential'
            WHEN attempt_count > 0 THEN 'tried' END AS exposure,
       entry_count, attempt_count, first_entry_at, last_entry_at,
       (SELECT count(*) FROM ${listed_sales} s
        WHERE s.agent_id = a.agent_id AND sale_ts <= last_entry_at) AS exposed_sales
FROM accounts a
QUALIFY exposure IS NOT NULL
