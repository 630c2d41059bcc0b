WITH marked AS (
    SELECT *, start - lag(start) OVER (PARTITION BY source_dataset, host ORDER BY start) > 300
        AS opens
    FROM unified_flows
    WHERE binary_label = 1 AND start IS NOT NULL AND host IS NOT NULL
)
SELECT source_dataset, host, min(start) AS first_start, max(start) AS last_start, count(*)
    AS n_flows,
    count(DISTINCT destination) AS n_targets, sum(total_bytes) AS total_bytes
FROM (SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY source_dataset, host ORDER BY start) AS episode
    FROM marked)
GROUP BY source_dataset, host, episode
