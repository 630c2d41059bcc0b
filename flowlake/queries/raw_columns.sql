-- The column names of each raw table.
SELECT 'unsw' AS dataset, list(column_name) AS names FROM (DESCRIBE raw_unsw)
UNION ALL
SELECT 'cic', list(column_name) FROM (DESCRIBE raw_cic)
