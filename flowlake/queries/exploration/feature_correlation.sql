-- Two copies of each normal flow and three of each attack stand in for the weights 1 and 1.5.
WITH flows AS (
    SELECT binary_label,
        ['flow_duration', 'fwd_bytes', 'bwd_bytes', 'fwd_pkts', 'bwd_pkts', 'total_bytes',
            'flow_pkts_per_sec', 'flow_bytes_per_sec', 'down_up_ratio'] AS names,
        [flow_duration, fwd_bytes, bwd_bytes, fwd_pkts, bwd_pkts, total_bytes,
            flow_pkts_per_sec, flow_bytes_per_sec, down_up_ratio] AS point,
        unnest(range(2 + binary_label)) AS copy_no
    FROM unified_flows
), cells AS (
    SELECT copy_no, names[cell // 9 + 1] AS feature_a, names[cell % 9 + 1] AS feature_b,
        point[cell // 9 + 1] AS a, point[cell % 9 + 1] AS b
    FROM (SELECT *, unnest(range(81)) AS cell FROM flows)
)
SELECT feature_a, feature_b, nullif(corr(a, b) FILTER (copy_no = 0), 'NaN') AS corr,
    nullif(corr(a, b), 'NaN') AS corr_balanced
FROM cells
GROUP BY ALL
