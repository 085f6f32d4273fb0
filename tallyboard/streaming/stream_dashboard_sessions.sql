WITH marked AS (
    SELECT *,
           coalesce(requested_at >= lag(requested_at) OVER in_order + INTERVAL 1 HOUR, true)
               AS opens
    FROM ${page_views}
    WHERE user_key IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_key ORDER BY requested_at)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_key ORDER BY requested_at) AS session_no
    FROM marked
)
SELECT user_key, min(requested_at) AS session_start, max(requested_at) AS last_view_at,
       count(*) AS view_count, count(DISTINCT client_addr) AS address_count
FROM numbered
GROUP BY user_key, session_no
