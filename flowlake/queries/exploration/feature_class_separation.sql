-- The Mann-Whitney form: the attacks' sum of mid-ranks, less the smallest sum possible.
SELECT source_dataset, feature,
    count(*) FILTER (binary_label = 0) AS n_normal, count(*) FILTER (binary_label = 1) AS n_attack,
    (sum(mid_rank * binary_label) - n_attack * (n_attack + 1) / 2) / nullif(n_attack * n_normal, 0)
        AS auc
FROM (SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mid_rank
    FROM feature_values
    WINDOW by_value AS (PARTITION BY source_dataset, feature ORDER BY value))
GROUP BY source_dataset, feature
