WITH RECURSIVE edges AS (
    SELECT DISTINCT host AS src, destination AS dst
    FROM unified_flows
    WHERE binary_label = 1 AND host <> destination
), reached(host, hops, origin) USING KEY (host) AS (
    SELECT DISTINCT src, 0, src FROM edges WHERE src NOT IN (SELECT dst FROM edges)
    UNION ALL
    SELECT dst, hops + 1, min(origin)
    FROM reached JOIN edges ON src = host
    WHERE dst NOT IN (SELECT host FROM recurring.reached)
    GROUP BY dst, hops
)
SELECT * FROM reached
