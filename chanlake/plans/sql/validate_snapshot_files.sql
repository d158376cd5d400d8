-- Per object: loadability, state and record counts.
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
rec AS (
    SELECT file_id, good, json_extract_string(doc, '$.kind') AS kind, json_extract_string(doc, '$.etag') AS etag, json_extract_string(doc, '$.id') AS id,
           json_extract_string(doc, '$.statistics.viewCount') AS vc, json_extract_string(doc, '$.statistics.subscriberCount') AS sc, json_extract_string(doc, '$.statistics.videoCount') AS nc
    FROM lines
),
per AS (
    SELECT file_id,
           count(*) FILTER (WHERE good) AS records,
           count(*) FILTER (WHERE NOT good) AS malformed,
           count(DISTINCT id) FILTER (WHERE good) AS channels,
           count(*) FILTER (WHERE good AND (kind IS NULL OR etag IS NULL OR id IS NULL)) AS missing_key,
           count(*) FILTER (WHERE good AND ((vc IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(vc, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) IS NULL)
                                          OR (sc IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(sc, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) IS NULL)
                                          OR (nc IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(nc, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) IS NULL))) AS bad_counter
    FROM rec GROUP BY file_id
)
SELECT f.file_id, f.object_key, f.layout, o.loadable,
       CASE WHEN o.loadable THEN 'SUCCEEDED' WHEN ends_with(f.object_key, '.json') THEN 'FAILED' ELSE 'SKIPPED' END AS state,
       coalesce(p.records, 0) AS records, coalesce(p.malformed, 0) AS malformed, coalesce(p.channels, 0) AS channels,
       coalesce(p.missing_key, 0) AS missing_key, coalesce(p.bad_counter, 0) AS bad_counter
FROM snapshot_files f JOIN objects o USING (file_id) LEFT JOIN per p USING (file_id)
