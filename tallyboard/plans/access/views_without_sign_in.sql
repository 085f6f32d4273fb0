WITH events AS (
    SELECT request_id, requested_at, user_key, true AS is_view FROM ${page_views}
    WHERE user_key IS NOT NULL
    UNION ALL
    SELECT request_id, requested_at, user_key, false FROM ${sign_in_attempts}
    WHERE agent_id IS NOT NULL
), marked AS (
    SELECT *, max(requested_at) FILTER (NOT is_view) OVER in_order AS signed_in_at,
           requested_at >= lag(requested_at) OVER in_order + INTERVAL 1 HOUR AS after_pause
    FROM events
    WINDOW in_order AS (PARTITION BY user_key ORDER BY requested_at)
), stretches AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_key ORDER BY requested_at)
                  AS stretch_no
    FROM marked
)
SELECT request_id, requested_at, user_key, signed_in_at, agent_id,
       CASE WHEN agent_id IS NULL THEN 'unknown_user'
            WHEN signed_in_at IS NULL THEN 'never_signed_in'
            ELSE 'expired' END AS finding
FROM stretches LEFT JOIN ${agents_by_name} USING (user_key)
QUALIFY bool_and(is_view) OVER (PARTITION BY user_key, stretch_no ORDER BY requested_at)
