SELECT d.dataset,
    (SELECT count(*) FROM lake_listing WHERE
        regexp_full_match(file_path, '/data/raw/' || d.dataset || '/[^/]*\.parquet[^/]*'))
            AS n_files,
    coalesce(landed.n_all, 0) AS n_rows, coalesce(landed.n_unique, 0) AS n_distinct,
    coalesce(sent.n_sent, 0)::BIGINT AS expected_rows,
    100 * abs(n_distinct - expected_rows) <= expected_rows AS ok
FROM raw_columns d
LEFT JOIN (SELECT dataset, count(*) AS n_all, count(DISTINCT cells) AS n_unique
    FROM raw_rows GROUP BY ALL) landed USING (dataset)
LEFT JOIN (SELECT dataset, sum(rows_sent) AS n_sent FROM publish_log GROUP BY ALL) sent
    USING (dataset)
