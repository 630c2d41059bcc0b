-- Every host keeps taking the lowest name that a neighbour holds.
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([host, destination]) AS a, unnest([destination, host]) AS b
    FROM unified_flows
    WHERE binary_label = 1 AND host IS NOT NULL AND destination IS NOT NULL
), named(host, component) USING KEY (host) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(offer.component)
    FROM named offer
    JOIN links ON a = offer.host
    JOIN recurring.named held ON b = held.host
    WHERE offer.component < held.component
    GROUP BY b
)
SELECT host, component, count(*) OVER (PARTITION BY component) AS n_hosts
FROM named
