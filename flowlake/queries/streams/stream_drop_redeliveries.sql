SELECT DISTINCT ON (topic, body) topic, _source_file, _ingest_ts, n_bytes
FROM good_messages
