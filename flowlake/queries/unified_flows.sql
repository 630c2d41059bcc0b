-- One cleaned, labelled flow with its features per distinct raw row.
WITH texts AS (
    SELECT 'UNSW' AS source_dataset, _source_file, _ingest_ts, label, attack_cat,
        srcip AS src, dstip AS dst, dsport AS port,
        CASE WHEN regexp_full_match(stime, '[0-9]{1,10}') THEN try_cast(stime AS BIGINT) END
            AS start,
        [label, dur, sbytes, dbytes, spkts, dpkts, sttl, dttl, sloss, dloss, sload, dload] AS fields
    FROM (SELECT DISTINCT * FROM raw_unsw)
    UNION ALL
    SELECT 'CICIDS', _source_file, _ingest_ts, label, NULL,
        source_ip, destination_ip, destination_port,
        CASE WHEN strftime(try_cast(start_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = start_time
            THEN epoch(try_cast(start_time AS TIMESTAMP))::BIGINT END,
        [label, flow_duration, total_length_of_fwd_packets, total_length_of_bwd_packets,
            total_fwd_packets, total_backward_packets]
    FROM (SELECT DISTINCT * FROM raw_cic)
), numbers AS (
    SELECT *, list_transform(fields, lambda field: CASE
        WHEN regexp_full_match(field, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            AND isfinite(try_cast(field AS DOUBLE))
        THEN try_cast(field AS DOUBLE) END) AS n
    FROM texts
)
SELECT source_dataset, _source_file, _ingest_ts, start,
    nullif(src, '') AS host, nullif(dst, '') AS destination, nullif(port, '') AS destination_port,
    coalesce(n[2], 0) / if(source_dataset = 'UNSW', 1, 1000000) AS flow_duration,
    coalesce(n[3], 0) AS fwd_bytes, coalesce(n[4], 0) AS bwd_bytes,
    coalesce(n[5], 0) AS fwd_pkts, coalesce(n[6], 0) AS bwd_pkts,
    coalesce(n[7], 0) AS sttl, coalesce(n[8], 0) AS dttl,
    coalesce(n[9], 0) AS sloss, coalesce(n[10], 0) AS dloss,
    coalesce(n[11], 0) AS sload, coalesce(n[12], 0) AS dload,
    fwd_bytes + bwd_bytes AS total_bytes,
    if(flow_duration > 0, (fwd_pkts + bwd_pkts) / flow_duration, 0) AS flow_pkts_per_sec,
    if(flow_duration > 0, total_bytes / flow_duration, 0) AS flow_bytes_per_sec,
    if(fwd_pkts > 0, bwd_pkts / fwd_pkts, 0) AS down_up_ratio,
    if(if(source_dataset = 'UNSW', n[1] = 0, lower(trim(label, ' ')) = 'benign'), 0, 1)
        AS binary_label,
    CASE WHEN source_dataset = 'UNSW' THEN coalesce(nullif(trim(attack_cat, ' '), ''), 'Normal')
        WHEN binary_label = 0 THEN 'Normal'
        ELSE trim(label, ' ') END AS attack_family,
    binary_label = 1 AND if(source_dataset = 'UNSW',
        n[1] IS DISTINCT FROM 1, coalesce(trim(label, ' '), '') = '') AS defaulted
FROM numbers
