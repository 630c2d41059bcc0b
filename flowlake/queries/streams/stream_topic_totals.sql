SELECT topic, count(*) AS n_messages, count(*) - count(reason) AS n_rows,
    sum(n_bytes)::BIGINT AS n_bytes
FROM checked_messages
GROUP BY topic
