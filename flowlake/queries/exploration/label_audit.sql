SELECT source_dataset, _source_file, count(*) AS n_flows,
    count(*) FILTER (binary_label = 1) AS n_attack,
    count(*) FILTER (defaulted) AS n_defaulted,
    count(*) FILTER (binary_label = 1 AND coalesce(attack_family, '') IN ('', 'Normal'))
        AS n_attack_without_family,
    count(*) FILTER (binary_label = 0 AND attack_family <> 'Normal') AS n_normal_with_family
FROM unified_flows
GROUP BY ALL
