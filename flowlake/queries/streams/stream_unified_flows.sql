WITH measured AS (
    SELECT DISTINCT ON (dataset, cells) *, trim(lake_row['label'], ' ') AS label,
        [if(isfinite(try_cast(lake_row[name] AS DOUBLE)), try_cast(lake_row[name] AS DOUBLE), 0)
            FOR name IN if(dataset = 'unsw', ['dur', 'sbytes', 'dbytes', 'spkts', 'dpkts'],
                ['flow_duration', 'total_length_of_fwd_packets', 'total_length_of_bwd_packets',
                    'total_fwd_packets', 'total_backward_packets'])] AS n
    FROM good_messages
)
SELECT n[1] / if(dataset = 'unsw', 1, 1000000) AS flow_duration,
    n[2] AS fwd_bytes, n[3] AS bwd_bytes, n[4] AS fwd_pkts, n[5] AS bwd_pkts,
    n[2] + n[3] AS total_bytes,
    if(flow_duration > 0, (n[4] + n[5]) / flow_duration, 0) AS flow_pkts_per_sec,
    if(flow_duration > 0, total_bytes / flow_duration, 0) AS flow_bytes_per_sec,
    if(n[4] > 0, n[5] / n[4], 0) AS down_up_ratio,
    if(if(dataset = 'unsw', try_cast(label AS DOUBLE) = 0, lower(label) = 'benign'), 0, 1)
        AS binary_label,
    CASE WHEN dataset = 'unsw' THEN coalesce(nullif(trim(lake_row['attack_cat'], ' '), ''),
        'Normal')
        WHEN binary_label = 0 THEN 'Normal' ELSE label END AS attack_family,
    if(dataset = 'unsw', 'UNSW', 'CICIDS') AS source_dataset, _source_file, _ingest_ts
FROM measured
