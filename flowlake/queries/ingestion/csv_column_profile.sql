SELECT file_path, column_name, column_no, count(value) AS n_values,
    count(*) FILTER (value <> raw) AS n_padded,
    count(*) FILTER (value = '') AS n_empty,
    count(*) FILTER (contains(value, chr(65533))) AS n_damaged,
    max(length(value))::INT AS max_length
FROM header_columns
LEFT JOIN (SELECT file_path, unnest(fields) AS raw, unnest(stripped) AS value,
        generate_subscripts(fields, 1)::INT AS column_no
    FROM checked_lines WHERE reason IS NULL) USING (file_path, column_no)
GROUP BY ALL
