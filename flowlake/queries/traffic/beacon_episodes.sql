WITH contacts AS (
    SELECT DISTINCT src_ip, dst_ip, floor(epoch_us(started_at) / 1e6)::BIGINT AS contact
    FROM edge_flows
    WHERE started_at IS NOT NULL AND src_ip != '' AND dst_ip != '' AND src_ip != dst_ip
), gaps AS (
    SELECT *, contact - lag(contact) OVER pair AS gap,
        lag(contact) OVER pair - lag(contact, 2) OVER pair AS gap_before
    FROM contacts WINDOW pair AS (PARTITION BY src_ip, dst_ip ORDER BY contact)
), numbered AS (
    SELECT *, sum(
        CASE WHEN gap >= 10 AND gap_before >= 10
            AND 5 * least(gap, gap_before) >= 4 * greatest(gap, gap_before) THEN 0 ELSE 1 END
    ) OVER (PARTITION BY src_ip, dst_ip ORDER BY contact) AS episode
    FROM gaps
)
SELECT src_ip, dst_ip, min(contact - gap) AS first_contact, max(contact) AS last_contact,
    count(*) + 1 AS n_contacts, avg(gap) AS mean_gap, min(gap) AS min_gap, max(gap) AS max_gap
FROM numbered GROUP BY src_ip, dst_ip, episode
HAVING n_contacts >= 10
