WITH payload AS (
    SELECT * FROM (SELECT dataset, unnest(names) AS key FROM raw_columns)
    WHERE key NOT IN ('_dataset', '_source_file', '_ingest_ts')
), judged AS (
    SELECT dataset, key, regexp_replace(value, '^[\s\v]+|[\s\v]+$', '', 'g') AS bare,
        try_cast(bare AS DOUBLE) AS number,
        CASE WHEN bare = '' THEN 'blank'
            WHEN lower(bare) = 'nan' THEN 'nan'
            WHEN regexp_full_match(lower(bare), '[+-]?inf(inity)?') THEN 'infinite'
            WHEN NOT regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'other'
            WHEN isfinite(number) THEN 'number'
            ELSE 'infinite' END AS kind
    FROM (SELECT dataset, unnest(cells, recursive := true) FROM raw_rows)
)
SELECT dataset, key AS column_name, coalesce(any_value(n_rows), 0) - count(kind) AS n_null,
    count(*) FILTER (kind = 'blank') AS n_blank, count(*) FILTER (kind = 'nan') AS n_nan,
    count(*) FILTER (kind = 'infinite') AS n_infinite, count(*) FILTER (kind = 'number')
        AS n_number,
    count(*) FILTER (kind = 'other') AS n_other,
    count(*) FILTER (kind = 'number' AND number < 0) AS n_negative
FROM payload
LEFT JOIN (SELECT dataset, count(*) AS n_rows FROM raw_rows GROUP BY ALL) USING (dataset)
LEFT JOIN judged USING (dataset, key)
GROUP BY dataset, key
