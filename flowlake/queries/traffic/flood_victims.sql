WITH minutes AS (
    SELECT source_dataset, destination AS host, destination_port AS port,
        floor(start / 60)::BIGINT * 60 AS minute_start, count(*) AS n_flows,
        count(DISTINCT flow.host) AS n_sources, count(*) FILTER (binary_label = 1) AS n_attack
    FROM unified_flows flow
    WHERE start IS NOT NULL AND destination IS NOT NULL AND destination_port IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(n_flows) OVER (PARTITION BY source_dataset, host, port)
    / count(DISTINCT minute_start) OVER (PARTITION BY source_dataset) AS usual_flows
FROM minutes
QUALIFY n_flows >= 10 AND n_flows >= 5 * usual_flows
