SELECT binary_label, feature, n_unsw, n_cic,
    max(abs(unsw_so_far / nullif(n_unsw, 0) - cic_so_far / nullif(n_cic, 0))) AS ks_distance
FROM (SELECT binary_label, feature,
        count(*) FILTER (source_dataset = 'UNSW') OVER whole AS n_unsw,
        count(*) FILTER (source_dataset = 'CICIDS') OVER whole AS n_cic,
        count(*) FILTER (source_dataset = 'UNSW') OVER by_value AS unsw_so_far,
        count(*) FILTER (source_dataset = 'CICIDS') OVER by_value AS cic_so_far
    FROM feature_values
    WINDOW whole AS (PARTITION BY binary_label, feature),
        by_value AS (PARTITION BY binary_label, feature ORDER BY value))
GROUP BY ALL
