-- Day-over-day change of each channel's counters across snapshot dates.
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
    SELECT l.file_id, l.line_no, o.arrived_at, o.snapshot_date, json_extract_string(doc, '$.id') AS id,
           TRY_CAST(NULLIF(regexp_extract(json_extract_string(doc, '$.statistics.viewCount'), '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS views,
           TRY_CAST(NULLIF(regexp_extract(json_extract_string(doc, '$.statistics.subscriberCount'), '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS subscribers,
           TRY_CAST(NULLIF(regexp_extract(json_extract_string(doc, '$.statistics.videoCount'), '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS videos
    FROM lines l JOIN objects o USING (file_id)
    WHERE o.loadable AND json_extract_string(doc, '$.id') IS NOT NULL
),
daily AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id, snapshot_date ORDER BY arrived_at DESC, file_id DESC, line_no DESC) AS rn
        FROM recs
    ) WHERE rn = 1
),
growth AS (
    SELECT id, snapshot_date, views, subscribers, videos,
           lag(snapshot_date) OVER w AS prev_date,
           views - lag(views) OVER w AS d_views,
           subscribers - lag(subscribers) OVER w AS d_subscribers,
           videos - lag(videos) OVER w AS d_videos
    FROM daily WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)
)
SELECT * FROM growth
