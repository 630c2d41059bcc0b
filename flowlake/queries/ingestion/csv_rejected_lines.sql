SELECT file_path, line_no, reason, if(unclosed, NULL, len(fields))::INT AS n_fields,
    len(names)::INT AS expected_fields, line_text
FROM checked_lines
WHERE reason IS NOT NULL
