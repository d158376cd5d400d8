-- Catalog record against the latest arrived snapshot record of each channel.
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
curated AS (
    SELECT l.file_id, l.line_no, o.object_key, o.arrived_at, o.snapshot_date,
           json_extract_string(doc, '$.query') AS query,
           json_extract_string(doc, '$.kind') AS kind,
           json_extract_string(doc, '$.etag') AS etag,
           json_extract_string(doc, '$.id') AS id,
           json_extract_string(doc, '$.snippet.title') AS title,
           substr(json_extract_string(doc, '$.snippet.description'), 1, 300) AS description,
           json_extract_string(doc, '$.snippet.publishedAt') AS publishedat,
           json_extract_string(doc, '$.snippet.country') AS country,
           json_extract_string(doc, '$.snippet.defaultLanguage') AS defaultlanguage,
           json_extract_string(doc, '$.contentDetails.relatedPlaylists.likes') AS likes,
           json_extract_string(doc, '$.contentDetails.relatedPlaylists.uploads') AS uploads,
           json_extract_string(doc, '$.statistics.viewCount') AS viewCount,
           json_extract_string(doc, '$.statistics.subscriberCount') AS subscriberCount,
           CAST(json_extract_string(doc, '$.statistics.hiddenSubscriberCount') AS BOOLEAN) AS hiddenSubscriberCount,
           json_extract_string(doc, '$.statistics.videoCount') AS videoCount
    FROM lines l JOIN objects o USING (file_id)
    WHERE l.good AND o.loadable
      AND substr(json_extract_string(doc, '$.snippet.description'), 1, 300) IS NOT NULL
      AND NOT regexp_matches(substr(json_extract_string(doc, '$.snippet.description'), 1, 300), '[^\x00-\x7F]')
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, file_id DESC, line_no DESC) AS rn
        FROM curated WHERE id IS NOT NULL
    ) WHERE rn = 1
)
SELECT c.id, c.etag AS catalog_etag, l.etag AS latest_etag, c.etag = l.etag AS same_etag,
       TRY_CAST(NULLIF(regexp_extract(c.statistics.viewCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS catalog_views, TRY_CAST(NULLIF(regexp_extract(l.viewCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS latest_views,
       TRY_CAST(NULLIF(regexp_extract(c.statistics.viewCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) - TRY_CAST(NULLIF(regexp_extract(l.viewCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS d_views
FROM channel_catalog c JOIN latest l ON l.id = c.id
