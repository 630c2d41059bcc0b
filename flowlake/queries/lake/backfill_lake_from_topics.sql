SELECT dataset, _source_file, count(*) FILTER (NOT added) AS rows_before,
    count(*) FILTER (added) AS rows_added, count(*) AS rows_after
FROM (
    SELECT dataset, _source_file, cells, false AS added FROM raw_rows
    UNION ALL
    SELECT DISTINCT dataset, _source_file, cells, true
    FROM good_messages ANTI JOIN raw_rows USING (dataset, cells)
)
GROUP BY ALL
