WITH payloads AS (
    SELECT 'UNSW' AS source_dataset, if(try_cast(label AS DOUBLE) = 0, 0, 1) AS binary_label, sent
    FROM (SELECT * EXCLUDE (_dataset, _source_file, _ingest_ts), list(_ingest_ts) AS sent
        FROM (SELECT DISTINCT * FROM raw_unsw) GROUP BY ALL)
    UNION ALL
    SELECT 'CICIDS', if(lower(trim(label, ' ')) = 'benign', 0, 1), sent
    FROM (SELECT * EXCLUDE (_dataset, _source_file, _ingest_ts), list(_ingest_ts) AS sent
        FROM (SELECT DISTINCT * FROM raw_cic) GROUP BY ALL)
), split AS (
    SELECT *, len(list_filter(sent, lambda ms: ms % 5 = 0)) AS held_out FROM payloads
)
SELECT source_dataset, binary_label, sum(held_out)::BIGINT AS n_held_out,
    sum(if(held_out < len(sent), held_out, 0))::BIGINT AS n_leaked,
    n_leaked / n_held_out AS leaked_share
FROM split WHERE held_out > 0 GROUP BY source_dataset, binary_label
