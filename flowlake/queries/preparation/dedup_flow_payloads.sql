WITH payloads AS (
    SELECT 'unsw' AS dataset, srcip AS src_ip, dur AS duration, label, lineages
    FROM (SELECT * EXCLUDE (_dataset, _source_file, _ingest_ts),
        list({'sent': _ingest_ts, 'file': _source_file, 'name': _dataset}) AS lineages
        FROM raw_unsw GROUP BY ALL)
    UNION ALL
    SELECT 'cic', source_ip, flow_duration, label, lineages
    FROM (SELECT * EXCLUDE (_dataset, _source_file, _ingest_ts),
        list({'sent': _ingest_ts, 'file': _source_file, 'name': _dataset}) AS lineages
        FROM raw_cic GROUP BY ALL)
)
SELECT dataset, list_min(lineages).file AS _source_file, list_min(lineages).sent AS _ingest_ts,
    src_ip, duration, label, len(lineages) AS n_copies, len(list_distinct(lineages)) AS n_sends
FROM payloads
