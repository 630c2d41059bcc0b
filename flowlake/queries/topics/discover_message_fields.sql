SELECT topic, key AS field, count(*) AS n_present, count(*) - count(value) AS n_null,
    count(*) FILTER (value = '') AS n_empty, any_value(n_messages) - count(*) AS n_absent,
    min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM (SELECT topic, msg_time, count(*) OVER (PARTITION BY topic) AS n_messages,
        unnest(map_entries(members), recursive := true)
    FROM good_messages)
GROUP BY ALL
