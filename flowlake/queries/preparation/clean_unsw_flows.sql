SELECT flow_duration, fwd_bytes, bwd_bytes, fwd_pkts, bwd_pkts, sttl, dttl, sloss, dloss, sload,
    dload,
    binary_label, attack_family, source_dataset, _source_file, _ingest_ts
FROM unified_flows
WHERE source_dataset = 'UNSW'
