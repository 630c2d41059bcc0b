SELECT folder, count(*) AS n_files, sum(size_bytes)::BIGINT AS size_bytes,
    sum(size_bytes * replication)::BIGINT AS replicated_bytes
FROM (SELECT *, unnest([left(file_path, place - 1) FOR place IN range(2, length(file_path) + 1)
        IF file_path[place] = '/']) AS folder
    FROM lake_listing)
GROUP BY folder
