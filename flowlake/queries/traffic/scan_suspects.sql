SELECT source_dataset, host, floor(start / 60)::BIGINT * 60 AS minute_start,
    count(DISTINCT (destination, destination_port)) AS n_targets, count(*) AS n_probes,
    count(*) FILTER (binary_label = 1) AS n_attack
FROM unified_flows
WHERE start IS NOT NULL AND host IS NOT NULL AND destination IS NOT NULL
    AND destination_port IS NOT NULL AND fwd_pkts + bwd_pkts <= 3
GROUP BY ALL
HAVING n_targets >= 10
