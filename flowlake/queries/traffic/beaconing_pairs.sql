WITH contacts AS (
    SELECT DISTINCT src_ip, dst_ip, floor(epoch_us(started_at) / 1e6)::BIGINT AS contact
    FROM edge_flows
    WHERE started_at IS NOT NULL AND src_ip != '' AND dst_ip != '' AND src_ip != dst_ip
), gaps AS (
    SELECT *, contact - lag(contact) OVER (PARTITION BY src_ip, dst_ip ORDER BY contact) AS gap
    FROM contacts
), measured AS (
    SELECT *, median(gap::DOUBLE) OVER (PARTITION BY src_ip, dst_ip) AS median_gap FROM gaps
)
SELECT src_ip, dst_ip, count(*) AS n_contacts,
    count(*) FILTER (10 * abs(gap - median_gap) <= median_gap) AS n_regular,
    median_gap, min(contact) AS first_contact, max(contact) AS last_contact
FROM measured GROUP BY src_ip, dst_ip, median_gap
HAVING n_contacts >= 10 AND median_gap >= 10 AND 4 * n_regular >= 3 * (n_contacts - 1)
