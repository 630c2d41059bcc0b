WITH pending AS (
    SELECT topic, msg_partition, count(*) AS n, min(msg_offset) AS resume_offset
    FROM (SELECT topic, msg_partition, msg_offset, dataset,
            [cell FOR cell IN cells IF list_contains(names, cell.key)] AS cells
        FROM good_messages JOIN raw_columns USING (dataset))
    ANTI JOIN raw_rows USING (dataset, cells)
    GROUP BY ALL
)
SELECT topic, msg_partition, count(*) AS n_messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, count(reason) AS n_bad, coalesce(n, 0) AS n_pending,
        resume_offset
FROM checked_messages LEFT JOIN pending USING (topic, msg_partition)
GROUP BY ALL
