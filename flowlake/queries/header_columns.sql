-- Each distinct name in a listed file's header, with its last position.
SELECT file_path, column_name, max(column_no)::INT AS column_no
FROM (SELECT file_path, unnest(stripped) AS column_name, generate_subscripts(stripped, 1)
    AS column_no
    FROM split_lines WHERE line_no = 1)
GROUP BY ALL
