-- Every line of a '.json' object the load does not merge, with the reason.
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
l2 AS (
    SELECT l.file_id, l.line_no, l.good, o.loadable,
           CASE WHEN l.good THEN json_extract_string(doc, '$.id') END AS id,
           CASE WHEN l.good THEN substr(json_extract_string(doc, '$.snippet.description'), 1, 300) END AS cut
    FROM lines l JOIN objects o USING (file_id)
    WHERE ends_with(o.object_key, '.json') AND o.layout IN ('array', 'lines')
),
r AS (
    SELECT file_id, line_no, id, cut,
           CASE WHEN NOT good THEN 'malformed'
                WHEN NOT loadable THEN 'object_failed'
                WHEN cut IS NULL THEN 'null_description'
                WHEN regexp_matches(cut, '[^\x00-\x7F]') THEN 'non_ascii' END AS reason
    FROM l2
)
SELECT file_id, line_no, reason, id,
       CASE WHEN reason = 'non_ascii'
            THEN CAST(length(regexp_extract(cut, '^([\x00-\x7F]*)', 1)) + 1 AS INTEGER) END AS first_bad_pos
FROM r WHERE reason IS NOT NULL
