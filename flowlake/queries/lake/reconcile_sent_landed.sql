SELECT dataset, source_file, coalesce(n_sent, 0)::BIGINT AS rows_sent,
    coalesce(n_all, 0) AS rows_landed, coalesce(n_unique, 0) AS rows_distinct,
    CASE WHEN 100 * abs(rows_distinct - rows_sent) <= rows_sent THEN 'complete'
        WHEN rows_distinct < rows_sent THEN 'short'
        ELSE 'surplus' END AS status
FROM (SELECT dataset, source_file, sum(rows_sent) AS n_sent FROM publish_log GROUP BY ALL)
FULL JOIN (SELECT dataset, _source_file AS source_file, count(*) AS n_all,
        count(DISTINCT cells) AS n_unique
    FROM raw_rows GROUP BY ALL) USING (dataset, source_file)
