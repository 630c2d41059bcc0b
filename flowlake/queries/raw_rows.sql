-- The rows of both raw tables, each as the sorted list of its non-null cells.
SELECT * EXCLUDE (whole), list_sort(list_filter(
    map_entries(whole::MAP(VARCHAR, VARCHAR)), lambda cell: cell.value IS NOT NULL)) AS cells
FROM (
    SELECT 'unsw' AS dataset, _source_file, _ingest_ts, label, to_json(t) AS whole FROM raw_unsw t
    UNION ALL
    SELECT 'cic', _source_file, _ingest_ts, label, to_json(t) FROM raw_cic t
)
