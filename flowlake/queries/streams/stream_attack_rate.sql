SELECT topic, _ingest_ts // 60000 * 60000 AS minute_start_ms, count(*) AS n_rows,
    count(*) FILTER (if(dataset = 'unsw', try_cast(lake_row['label'] AS DOUBLE) = 0,
        lower(trim(lake_row['label'], ' ')) = 'benign') IS NOT TRUE) AS n_attack,
    n_attack / n_rows AS attack_share,
    count(*) FILTER (epoch_us(msg_time) > (_ingest_ts::HUGEINT + 60000) * 1000) AS n_late
FROM good_messages
WHERE _ingest_ts >= 0
GROUP BY topic, minute_start_ms
