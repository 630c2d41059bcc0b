SELECT feature, (guess - (pow(2, guess) > value)::INT + (pow(2, guess + 1) <= value)::INT)
    AS bucket,
    count(*) FILTER (binary_label = 0) AS n_normal, count(*) FILTER (binary_label = 1) AS n_attack
FROM (SELECT *, floor(log2(if(value > 0 AND isfinite(value), value, NULL)))::INT AS guess
    FROM feature_values)
GROUP BY ALL
