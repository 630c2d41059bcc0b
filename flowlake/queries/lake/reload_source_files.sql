WITH delivered AS (
    SELECT DISTINCT replace(topic, '-raw', '') AS dataset,
        string_split(file_path, '/')[-1] AS _source_file, true AS is_delivered
    FROM source_manifest JOIN csv_headers USING (file_path)
    WHERE topic IN ('unsw-raw', 'cic-raw')
), every_row AS (
    SELECT *, is_new OR is_delivered IS NULL AS remains
    FROM (
        SELECT dataset, _source_file, label, false AS is_new FROM raw_rows
        UNION ALL
        SELECT replace(topic, '-raw', ''), _source_file, lake_row['label'], true
        FROM published_rows WHERE topic IN ('unsw-raw', 'cic-raw')
    ) LEFT JOIN delivered USING (dataset, _source_file)
)
SELECT dataset, _source_file,
    CASE WHEN count(is_delivered) = 0 THEN 'kept' WHEN bool_and(is_new) THEN 'added'
        ELSE 'replaced' END AS action,
    count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (remains) AS rows_after,
    count(DISTINCT label) FILTER (remains) AS n_labels
FROM every_row
GROUP BY dataset, _source_file
