-- The accepted lines with their key, by their CSV names and as a lake row.
SELECT topic, file_path, list_pos, dataset AS _dataset,
    string_split(file_path, '/')[-1] AS _source_file,
    dataset || '_' || (row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1) AS msg_key,
    map(list_select(names, kept), list_select(stripped, kept)) AS payload,
    map([lower(translate(name, ' /', '__')) FOR name IN map_keys(payload)], map_values(payload))
        AS lake_row
FROM checked_lines JOIN (
    SELECT file_path, list(column_no) AS kept FROM header_columns GROUP BY ALL) USING (file_path)
WHERE reason IS NULL
