-- Per snapshot date: records, channels and channels seen for the first time.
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
recs AS (
    SELECT o.snapshot_date, json_extract_string(doc, '$.id') AS id
    FROM lines l JOIN objects o USING (file_id)
    WHERE o.loadable AND json_extract_string(doc, '$.id') IS NOT NULL
),
firsts AS (SELECT id, min(snapshot_date) AS snapshot_date FROM recs GROUP BY id),
n AS (SELECT snapshot_date, count(*) AS new_channels FROM firsts GROUP BY snapshot_date)
SELECT r.snapshot_date, count(*) AS records, count(DISTINCT id) AS channels, coalesce(any_value(n.new_channels), 0) AS new_channels
FROM recs r LEFT JOIN n USING (snapshot_date) GROUP BY r.snapshot_date
