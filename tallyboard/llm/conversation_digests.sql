WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), sized AS (
    SELECT *, if(role = 'assistant', text, '') AS trained,
           CASE role WHEN 'system' THEN 11 WHEN 'user' THEN 13 WHEN 'assistant' THEN 12
                ELSE 18 + length(role) END AS marks,
           len(regexp_extract_all(text, '\\|</?s>|\[(/?(SYS|INST|ROLE)|ANSWER|END)\]')) AS escapes
    FROM turns
)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text))
           AS turns_sha256,
       sum(length(trained))::bigint AS loss_chars,
       sha256(string_agg(trained, '' ORDER BY turn, role, text)) AS loss_sha256,
       (sum(length(text) + marks + escapes) + 3)::bigint AS formatted_chars,
       false AS rewrites_history
FROM sized
GROUP BY conv_id
