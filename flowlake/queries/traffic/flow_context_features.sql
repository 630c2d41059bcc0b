SELECT source_dataset, _source_file, _ingest_ts, binary_label,
    host AS src_ip, destination AS dst_ip, start AS flow_start,
    if(host IS NULL OR start IS NULL, NULL, count(*) OVER sent) AS src_flows,
    if(host IS NULL OR start IS NULL, NULL, count(DISTINCT destination) OVER sent) AS src_peers,
    if(destination IS NULL OR start IS NULL, NULL, count(*) OVER received) AS dst_flows,
    if(destination IS NULL OR start IS NULL, NULL, count(DISTINCT host) OVER received) AS dst_peers
FROM unified_flows
WINDOW sent AS (PARTITION BY source_dataset, host ORDER BY start RANGE 59 PRECEDING),
    received AS (PARTITION BY source_dataset, destination ORDER BY start RANGE 59 PRECEDING)
