SELECT topic, msg_partition, msg_offset, place // 50000 AS batch_no,
    (place % 50000)::INT AS row_in_batch, printf('part_%05d.parquet', batch_no) AS file_name
FROM (SELECT *,
        row_number() OVER (PARTITION BY topic ORDER BY msg_time, msg_partition, msg_offset) - 1
            AS place
    FROM checked_messages WHERE reason IS NULL)
