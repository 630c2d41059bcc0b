SELECT 'raw_unsw' AS stage, count(*) AS n_rows FROM raw_unsw
UNION ALL SELECT 'raw_cic', count(*) FROM raw_cic
UNION ALL SELECT 'clean_unsw', count(*) FROM unified_flows WHERE source_dataset = 'UNSW'
UNION ALL SELECT 'clean_cic', count(*) FROM unified_flows WHERE source_dataset = 'CICIDS'
UNION ALL SELECT 'unified', count(*) FROM unified_flows
