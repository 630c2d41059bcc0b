SELECT source_dataset, flow_duration, fwd_bytes, bwd_bytes, fwd_pkts, bwd_pkts,
    count(*) FILTER (binary_label = 0) AS n_normal, count(*) FILTER (binary_label = 1) AS n_attack
FROM unified_flows
GROUP BY ALL
HAVING count(DISTINCT binary_label) = 2
