WITH fields AS (
    SELECT request_id, 'user_name' AS field_name, user_name AS typed FROM login_requests
    UNION
    SELECT request_id, 'credential', credential FROM login_requests
), quoted AS (
    SELECT *, substr(typed, strpos(typed, '''') + 1) AS rest FROM fields WHERE contains(typed, '''')
)
SELECT request_id, field_name,
       (length(typed) - length(replace(typed, '''', '')))::INT AS quote_count,
       contains(rest, '--') OR contains(rest, '/*') AS has_comment,
       contains(rest, ';') AS has_separator,
       list_has_any(list_transform(regexp_extract_all(rest, '[A-Za-z]+'), lambda word: lower(word)),
                    ['or', 'and', 'union', 'select']) AS has_keyword,
       CASE WHEN field_name = 'user_name' AND agent_id IS NOT NULL THEN 'known_name'
            WHEN has_comment OR has_separator OR has_keyword THEN 'tampered'
            ELSE 'stray_quote' END AS verdict
FROM quoted LEFT JOIN ${agents_by_name} ON user_key = lower(rtrim(typed, ' '))
