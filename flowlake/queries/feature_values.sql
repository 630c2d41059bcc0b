-- One row per flow and feature.
UNPIVOT (SELECT * FROM unified_flows)
ON flow_duration, fwd_bytes, bwd_bytes, fwd_pkts, bwd_pkts, total_bytes,
    flow_pkts_per_sec, flow_bytes_per_sec, down_up_ratio
INTO NAME feature VALUE value
