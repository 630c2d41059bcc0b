WITH parts AS (
    SELECT DISTINCT split_part(file_path, '/', 4) AS dataset,
        try_cast(regexp_extract(file_path, '[0-9]+') AS BIGINT) AS number
    FROM lake_listing
    WHERE size_bytes > 0
        AND regexp_full_match(file_path, '/data/raw/(unsw|cic)/part_[0-9]{1,18}\.parquet')
)
SELECT dataset, lag(number, 1, -1) OVER (PARTITION BY dataset ORDER BY number) + 1 AS first_missing,
    number - 1 AS last_missing, number - first_missing AS n_missing
FROM parts
QUALIFY n_missing > 0
