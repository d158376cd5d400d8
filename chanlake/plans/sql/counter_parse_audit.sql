-- Counter values that are not plain digit strings, by field and value.
WITH parsed AS (
    SELECT file_id, line_no, line,
           CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS good
    FROM snapshot_lines
),
lines AS (
    SELECT file_id, line_no, line, good, CASE WHEN good THEN line END AS doc FROM parsed
),
objects AS (
    SELECT f.file_id, f.object_key, f.arrived_at, f.layout,
           TRY_CAST(regexp_extract(f.object_key, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) AS DATE) AS snapshot_date,
           f.layout IN ('array', 'lines') AND coalesce(b.malformed, 0) = 0 AS readable,
           ends_with(f.object_key, '.json') AND f.layout IN ('array', 'lines') AND coalesce(b.malformed, 0) = 0 AS loadable
    FROM snapshot_files f
    LEFT JOIN (SELECT file_id, count(*) FILTER (WHERE NOT good) AS malformed FROM lines GROUP BY file_id) b USING (file_id)
),
vals AS (
    SELECT 'viewCount' AS field, json_extract_string(doc, '$.statistics.viewCount') AS value FROM lines WHERE good
    UNION ALL SELECT 'subscriberCount', json_extract_string(doc, '$.statistics.subscriberCount') FROM lines WHERE good
    UNION ALL SELECT 'videoCount', json_extract_string(doc, '$.statistics.videoCount') FROM lines WHERE good
)
SELECT field, value, TRY_CAST(NULLIF(regexp_extract(value, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) IS NOT NULL AS parses, count(*) AS records
FROM vals WHERE value IS NOT NULL AND NOT regexp_matches(value, '^[0-9]+$')
GROUP BY field, value
