SELECT a.request_id, agent_id, v.request_id AS view_request_id,
       (epoch_us(v.requested_at) - epoch_us(a.requested_at)) // 1000 AS wait_ms
FROM ${sign_in_attempts} a
LEFT JOIN ${page_views} v
    ON v.user_key = a.user_key
    AND v.requested_at BETWEEN a.requested_at AND a.requested_at + INTERVAL 60 SECOND
WHERE agent_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.request_id ORDER BY v.requested_at, v.request_id) = 1
