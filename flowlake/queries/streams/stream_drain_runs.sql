WITH marked AS (
    SELECT topic, msg_time,
        epoch_us(msg_time) - epoch_us(lag(msg_time) OVER (ORDER BY msg_time)) > 60000000 AS opens
    FROM checked_messages
)
SELECT min(msg_time) AS run_start, max(msg_time) AS run_end,
    count(*) FILTER (topic = 'unsw-raw') AS n_unsw, count(*) FILTER (topic = 'cic-raw') AS n_cic
FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY msg_time) AS run_no FROM marked)
GROUP BY run_no
