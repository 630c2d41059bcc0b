SELECT source_dataset, binary_label, feature, count(*) AS n_flows,
    count(*) FILTER (value = 0) AS n_zero, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_samp(value) AS std_value, median(value) AS median_value
FROM feature_values
GROUP BY ALL
