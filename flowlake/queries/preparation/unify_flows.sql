SELECT flow_duration, fwd_bytes, bwd_bytes, fwd_pkts, bwd_pkts,
    total_bytes, flow_pkts_per_sec, flow_bytes_per_sec, down_up_ratio,
    binary_label, attack_family, source_dataset, _source_file, _ingest_ts
FROM unified_flows
