SELECT source_dataset,
    row_number() OVER (PARTITION BY source_dataset ORDER BY total_bytes DESC, host)::INT AS place,
    host, total_bytes, n_flows, n_attack, n_peers
FROM (SELECT source_dataset, host, sum(total_bytes) AS total_bytes, count(*) AS n_flows,
        count(*) FILTER (binary_label = 1) AS n_attack, count(DISTINCT destination) AS n_peers
    FROM unified_flows WHERE host IS NOT NULL GROUP BY ALL)
QUALIFY place <= 20
