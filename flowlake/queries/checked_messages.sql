-- The messages of the two flow topics, with the reason why each is bad, or null.
SELECT *, try(decode(msg_value)) AS body, coalesce(octet_length(msg_value), 0) AS n_bytes,
    CASE WHEN n_bytes = 0 THEN 'empty'
        WHEN body IS NULL THEN 'bad_utf8'
        WHEN NOT json_valid(body) THEN 'bad_json'
        WHEN NOT regexp_matches(body, '^\s*\{') THEN 'not_object' END AS reason
FROM topic_messages
WHERE topic IN ('unsw-raw', 'cic-raw')
