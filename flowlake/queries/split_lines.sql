-- The non-empty lines of the listed files, headers as line 1, decoded and split into fields.
WITH bytes AS (
    SELECT file_path, line_no, line_bytes AS raw FROM csv_lines WHERE octet_length(line_bytes) > 0
    UNION ALL
    SELECT file_path, 1, unhex(regexp_replace(hex(header_bytes), '^EFBBBF', '')) FROM csv_headers
), decoded AS (
    SELECT file_path, line_no, coalesce(try(decode(raw)), decode(unhex(array_to_string(
        [if(length(code) = 2 AND code >= '80', 'EFBFBD', code) FOR code IN regexp_extract_all(
            hex(raw), '[CD].[89AB].|E.(?:[89AB].){2}|F.(?:[89AB].){3}|..')], '')))) AS line_text
    FROM bytes
), split AS (
    SELECT *, regexp_extract_all(',' || line_text, ',(?:"(?:[^"]|"")*"?)?[^,]*') AS pieces
    FROM decoded
)
SELECT m.*, line_no, line_text,
    regexp_full_match(pieces[-1], ',"([^"]|"")*') AS unclosed,
    [if(starts_with(piece, ',"'),
        replace(regexp_extract(piece, '^,"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_replace(piece, '^,"(?:[^"]|"")*"?', ''),
        piece[2:]) FOR piece IN pieces] AS fields,
    [regexp_replace(field, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
        FOR field IN fields] AS stripped
FROM split JOIN source_manifest m USING (file_path)
