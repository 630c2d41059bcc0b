WITH sightings AS (
    SELECT dataset, _ingest_ts, in_lake, [cell FOR cell IN cells IF list_contains(names, cell.key)
        AND cell.key NOT IN ('_dataset', '_source_file', '_ingest_ts')] AS payload
    FROM (
        SELECT dataset, _ingest_ts, cells, true AS in_lake FROM raw_rows
        UNION ALL
        SELECT dataset, _ingest_ts, cells, false FROM good_messages
    ) JOIN raw_columns USING (dataset)
), flows AS (
    SELECT dataset, map_from_entries(payload) AS lake_row,
        min(_ingest_ts) AS first_ingest_ts, max(_ingest_ts) AS last_ingest_ts,
        CASE WHEN NOT bool_or(in_lake) THEN 'inserted'
            WHEN first_ingest_ts < min(_ingest_ts) FILTER (in_lake)
                OR last_ingest_ts > max(_ingest_ts) FILTER (in_lake) THEN 'updated'
            ELSE 'unchanged' END AS outcome
    FROM sightings
    GROUP BY dataset, payload
), measured AS (
    SELECT *, [if(isfinite(try_cast(lake_row[name] AS DOUBLE)), try_cast(lake_row[name] AS DOUBLE),
        0)
        FOR name IN if(dataset = 'unsw', ['dur', 'sbytes', 'dbytes'],
            ['flow_duration', 'total_length_of_fwd_packets', 'total_length_of_bwd_packets'])] AS n,
        trim(lake_row['label'], ' ') AS label
    FROM flows
)
SELECT if(dataset = 'unsw', 'UNSW', 'CICIDS') AS source_dataset, first_ingest_ts, last_ingest_ts,
    n[1] / if(dataset = 'unsw', 1, 1000000) AS flow_duration, n[2] + n[3] AS total_bytes,
    if(if(dataset = 'unsw', try_cast(label AS DOUBLE) = 0, lower(label) = 'benign'), 0, 1)
        AS binary_label,
    CASE WHEN dataset = 'unsw' THEN coalesce(nullif(trim(lake_row['attack_cat'], ' '), ''),
        'Normal')
        WHEN binary_label = 0 THEN 'Normal' ELSE label END AS attack_family,
    outcome
FROM measured
