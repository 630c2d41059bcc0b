WITH cells AS (
    SELECT 'unsw' AS dataset, _source_file, _ingest_ts, dsport AS port, dur AS length,
        MAP {'sport': sport, 'dsport': dsport, 'sbytes': sbytes, 'dbytes': dbytes, 'sttl': sttl,
            'dttl': dttl, 'label': label, 'dur': dur} AS documented
    FROM raw_unsw
    UNION ALL
    SELECT 'cic', _source_file, _ingest_ts, destination_port, flow_duration,
        MAP {'source_port': source_port, 'destination_port': destination_port,
            'protocol': protocol, 'flow_duration': flow_duration,
            'total_fwd_packets': total_fwd_packets}
    FROM raw_cic
), checked AS (
    SELECT *, list_sort([cell.key FOR cell IN map_entries(documented) IF NOT (
        regexp_full_match(cell.value, '[\s\v]*(' || CASE cell.key
            WHEN 'dur' THEN '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
            WHEN 'label' THEN '([+-]?0{1,18}|\+?0{0,17}1)(\.0)?'
            ELSE '[+-]?\d{1,18}(\.0)?' END || ')?[\s\v]*')
        AND isfinite(try_cast(cell.value AS DOUBLE)) IS NOT FALSE)]) AS bad_columns
    FROM cells
)
SELECT dataset, _source_file, _ingest_ts, bad_columns,
    if(len(bad_columns) = 0, try_cast(port AS BIGINT), NULL) AS dst_port,
    if(len(bad_columns) = 0, try_cast(length AS DOUBLE), NULL) AS duration
FROM checked
