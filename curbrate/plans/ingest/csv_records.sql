-- The unquoted fields of every record of the uploaded files; the header is record 1.
WITH files AS (
    SELECT file_id, regexp_extract_all(
        regexp_replace(content, '^\x{FEFF}', '') || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1
    ) AS lines
    FROM reading_files
), parsed AS (
    SELECT file_id, list_transform(
        list_filter(lines, lambda line: line <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
            lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        )
    ) AS records
    FROM files
)
SELECT file_id, records[1] AS header, generate_subscripts(records, 1) AS record_no,
    unnest(records) AS fields
FROM parsed
