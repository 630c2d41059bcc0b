SELECT source_dataset, n_flows, ((2000 * n_flows + n_all) // (2 * n_all))::BIGINT / 10 AS pct
FROM (SELECT source_dataset, count(*) AS n_flows, sum(count(*)) OVER () AS n_all
    FROM unified_flows GROUP BY source_dataset)
