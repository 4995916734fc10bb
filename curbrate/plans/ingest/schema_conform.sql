WITH split AS (
    SELECT line_id, string_split(line_text, ',') AS f FROM feature_lines
), judged AS (
    SELECT line_id, f, CASE
        WHEN f IS NULL OR len(f) <> 7 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            OR starts_with(f[1], '0000') OR try_cast(f[1] AS TIMESTAMP) IS NULL THEN 'ts'
        WHEN NOT regexp_full_match(f[2], '-?\d{1,18}(\.0)?') THEN 'occupancy'
        WHEN NOT regexp_full_match(f[3], '-?\d{1,18}(\.0)?') THEN 'capacity'
        WHEN NOT regexp_full_match(f[4], '-?\d{1,18}(\.0)?') THEN 'queue_length'
        WHEN NOT regexp_full_match(f[5], '-?\d{1,18}(\.0)?') THEN 'traffic'
        WHEN NOT regexp_full_match(f[6], '-?\d{1,18}(\.0)?') THEN 'is_special_day'
        WHEN NOT regexp_full_match(f[7], '-?\d{1,18}(\.\d+)?') THEN 'vehicle_weight'
    END AS reason
    FROM split
)
SELECT line_id, reason, kept[1]::TIMESTAMP AS ts,
    replace(kept[2], '.0', '')::BIGINT AS occupancy,
    replace(kept[3], '.0', '')::BIGINT AS capacity,
    replace(kept[4], '.0', '')::BIGINT AS queue_length,
    replace(kept[5], '.0', '')::BIGINT AS traffic,
    replace(kept[6], '.0', '')::BIGINT AS is_special_day,
    kept[7]::DOUBLE AS vehicle_weight
FROM (SELECT line_id, reason, if(reason IS NULL, f, NULL) AS kept FROM judged)
