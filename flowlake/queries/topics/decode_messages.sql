SELECT topic, msg_partition, msg_offset,
    map_from_entries([member FOR member IN map_entries(members)
        IF member.key NOT IN ('_dataset', '_source_file', '_ingest_ts')]) AS payload,
    _dataset, _source_file, _ingest_ts
FROM good_messages
