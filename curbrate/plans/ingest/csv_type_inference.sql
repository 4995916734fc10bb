-- uses: csv_records
WITH cells AS (
    SELECT file_id, column_name,
        if(record_no > 1 AND len(fields) = len(header),
            fields[list_position(header, column_name)], NULL) AS field
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM csv_records)
), types AS (
    SELECT column_name,
        count(*) FILTER (field <> '') AS filled, count(*) FILTER (field = '') AS blank,
        CASE filled
            WHEN 0 THEN 'empty'
            WHEN count(*) FILTER (regexp_full_match(field, '-?[0-9]{1,18}')) THEN 'bigint'
            WHEN count(*) FILTER (regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string'
        END AS inferred_type
    FROM cells
    GROUP BY file_id, column_name
)
SELECT column_name, inferred_type, count(*) AS files, sum(filled)::BIGINT AS filled_fields,
    sum(blank)::BIGINT AS empty_fields
FROM types
GROUP BY column_name, inferred_type
