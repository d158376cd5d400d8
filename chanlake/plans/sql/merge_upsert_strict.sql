-- The same merge under the standard rule: fails if a target row matches two source rows.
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
first_object AS (
    SELECT file_id FROM objects
    WHERE loadable AND file_id IN (SELECT file_id FROM curated)
    ORDER BY arrived_at, file_id LIMIT 1
),
src AS (SELECT query, kind, etag, id, title, description, publishedat, country, defaultlanguage, likes, uploads, viewCount, subscriberCount, hiddenSubscriberCount, videoCount FROM curated WHERE file_id IN (SELECT file_id FROM first_object)),
target AS (SELECT query, kind, etag, id, title, description, publishedat, country, defaultlanguage, likes, uploads, viewCount, subscriberCount, hiddenSubscriberCount, videoCount FROM warehouse_channels),
multi AS (SELECT kind, etag, id FROM src WHERE kind IS NOT NULL AND etag IS NOT NULL AND id IS NOT NULL GROUP BY kind, etag, id HAVING count(*) > 1),
conflict AS (SELECT count(*) > 0 AS failed FROM target t JOIN multi m ON m.kind = t.kind AND m.etag = t.etag AND m.id = t.id),
matched AS (
    SELECT s.* FROM src s WHERE s.kind IS NOT NULL AND s.etag IS NOT NULL AND s.id IS NOT NULL
      AND EXISTS (SELECT 1 FROM target t WHERE t.kind = s.kind AND t.etag = s.etag AND t.id = s.id)
),
merged AS (
    SELECT query, kind, etag, id, title, description, publishedat, country, defaultlanguage, likes, uploads, viewCount, subscriberCount, hiddenSubscriberCount, videoCount FROM target t
    WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.kind = t.kind AND m.etag = t.etag AND m.id = t.id)
    UNION ALL
    SELECT m.query, m.kind, m.etag, m.id, m.title, m.description, m.publishedat, m.country, m.defaultlanguage,
           m.likes, m.uploads, m.viewCount, m.subscriberCount, m.hiddenSubscriberCount, m.videoCount
    FROM target t JOIN matched m ON m.kind = t.kind AND m.etag = t.etag AND m.id = t.id
    UNION ALL
    SELECT query, kind, etag, id, title, description, publishedat, country, defaultlanguage, likes, uploads, viewCount, subscriberCount, hiddenSubscriberCount, videoCount FROM src s
    WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.kind = s.kind AND t.etag = s.etag AND t.id = s.id)
)
SELECT query, kind, etag, id, title, description, publishedat, country, defaultlanguage, likes, uploads, viewCount, subscriberCount, hiddenSubscriberCount, videoCount, false AS failed FROM merged WHERE NOT (SELECT failed FROM conflict)
UNION ALL
SELECT query, kind, etag, id, title, description, publishedat, country, defaultlanguage, likes, uploads, viewCount, subscriberCount, hiddenSubscriberCount, videoCount, true AS failed FROM target WHERE (SELECT failed FROM conflict)
