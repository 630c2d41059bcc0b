SELECT source_dataset, binary_label, attack_family, count(*) AS n_flows,
    sum(total_bytes) AS total_bytes, sum(fwd_pkts + bwd_pkts) AS total_pkts,
    avg(flow_duration) AS mean_duration
FROM unified_flows
GROUP BY ALL
