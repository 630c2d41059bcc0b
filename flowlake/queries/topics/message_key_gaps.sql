WITH seen AS (
    SELECT DISTINCT topic, _source_file, try_cast(
        regexp_extract(try(decode(msg_key)), '^(?:unsw|cic)_([0-9]{1,18})$', 1) AS BIGINT) AS place
    FROM good_messages
    WHERE _source_file IS NOT NULL AND place IS NOT NULL
)
SELECT topic, _source_file,
    lag(place, 1, -1) OVER (PARTITION BY topic, _source_file ORDER BY place) + 1 AS first_missing,
    place - 1 AS last_missing, place - first_missing AS n_missing
FROM seen
QUALIFY n_missing > 0
