-- Each line beside its header's names, with the reason for rejecting it, or null.
SELECT line.*, header.stripped AS names,
    CASE WHEN line.unclosed THEN 'unclosed_quote'
        WHEN len(line.fields) < len(header.fields) THEN 'too_few_fields'
        WHEN len(line.fields) > len(header.fields) THEN 'too_many_fields' END AS reason
FROM split_lines line JOIN split_lines header USING (file_path)
WHERE header.line_no = 1 AND line.line_no > 1
