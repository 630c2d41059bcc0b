WITH placed AS (
    SELECT topic, members, unnest([50000, 500]) AS batch_size,
        row_number() OVER (PARTITION BY topic ORDER BY msg_time, msg_partition, msg_offset) - 1
            AS place
    FROM good_messages
), batches AS (
    SELECT topic, batch_size, place // batch_size AS batch_no, count(*) AS n_rows
    FROM placed GROUP BY ALL
), filled AS (
    SELECT topic, batch_size, batch_no, key, count(value) AS n_not_null,
        count(nullif(value, '')) AS n_not_blank
    FROM (SELECT topic, batch_size, place // batch_size AS batch_no,
        unnest(map_entries(members), recursive := true) FROM placed)
    GROUP BY ALL
)
SELECT topic, batch_size, batch_no, n_rows, count(key)::INT AS n_cols,
    coalesce(max(100 * (n_rows - n_not_null) / n_rows), 0) AS max_null_pct,
    coalesce(max(100 * (n_rows - n_not_blank) / n_rows), 0) AS max_blank_pct,
    max_null_pct <= 50 AS ok
FROM batches LEFT JOIN filled USING (topic, batch_size, batch_no)
GROUP BY topic, batch_size, batch_no, n_rows
