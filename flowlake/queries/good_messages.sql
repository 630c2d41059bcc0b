-- The good messages with their members, by their own names and as the cells of a lake row.
SELECT topic, msg_partition, msg_offset, msg_key, msg_time, body, n_bytes, members,
    replace(topic, '-raw', '') AS dataset,
    members['_dataset'] AS _dataset,
    members['_source_file'] AS _source_file,
    try_cast(members['_ingest_ts'] AS BIGINT) AS _ingest_ts,
    list_sort([{'key': lower(translate(member.key, ' /', '__')), 'value': member.value}
        FOR member IN map_entries(members) IF member.value IS NOT NULL]) AS cells,
    map_from_entries(cells) AS lake_row
FROM (SELECT *, if(reason IS NULL, body, '{}')::JSON::MAP(VARCHAR, VARCHAR) AS members
    FROM checked_messages)
WHERE reason IS NULL
