SELECT dataset, file_path, coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
    coalesce(sum(n_rejected), 0)::BIGINT AS n_rejected,
    count(*) - count(header_bytes) AS n_missing
FROM source_manifest
LEFT JOIN csv_headers USING (file_path)
LEFT JOIN (SELECT file_path, count(*) - count(reason) AS n_rows, count(reason) AS n_rejected
    FROM checked_lines GROUP BY ALL) USING (file_path)
GROUP BY GROUPING SETS ((dataset, file_path), (dataset))
