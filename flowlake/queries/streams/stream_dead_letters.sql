SELECT topic, msg_partition, msg_offset, msg_time, reason, n_bytes
FROM checked_messages
WHERE reason IS NOT NULL
