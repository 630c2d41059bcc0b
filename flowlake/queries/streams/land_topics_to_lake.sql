SELECT topic, _dataset, _source_file, _ingest_ts,
    lake_row[if(dataset = 'unsw', 'srcip', 'source_ip')] AS src_ip,
    lake_row[if(dataset = 'unsw', 'dur', 'flow_duration')] AS duration,
    lake_row['label'] AS label,
    len(lengths)::INT AS n_values, coalesce(list_sum(lengths), 0)::BIGINT AS n_chars
FROM (SELECT *, [length(cell.value) FOR cell IN cells
        IF cell.key NOT IN ('_dataset', '_source_file', '_ingest_ts')] AS lengths
    FROM good_messages)
