-- Records of well-formed '.json' objects with their object, date and arrival.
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
)
SELECT l.file_id, l.line_no, o.object_key, o.snapshot_date, o.arrived_at,
           json_extract_string(doc, '$.query') AS query, json_extract_string(doc, '$.kind') AS kind, json_extract_string(doc, '$.etag') AS etag, json_extract_string(doc, '$.id') AS id,
           CASE WHEN json_type(doc, '$.snippet') = 'OBJECT' THEN {
               'title': json_extract_string(doc, '$.snippet.title'), 'description': json_extract_string(doc, '$.snippet.description'),
               'publishedAt': json_extract_string(doc, '$.snippet.publishedAt'), 'country': json_extract_string(doc, '$.snippet.country'),
               'defaultLanguage': json_extract_string(doc, '$.snippet.defaultLanguage')} END AS snippet,
           CASE WHEN json_type(doc, '$.contentDetails') = 'OBJECT' THEN {
               'relatedPlaylists': CASE WHEN json_type(doc, '$.contentDetails.relatedPlaylists') = 'OBJECT' THEN {
                   'likes': json_extract_string(doc, '$.contentDetails.relatedPlaylists.likes'),
                   'uploads': json_extract_string(doc, '$.contentDetails.relatedPlaylists.uploads')} END} END AS contentDetails,
           CASE WHEN json_type(doc, '$.statistics') = 'OBJECT' THEN {
               'viewCount': json_extract_string(doc, '$.statistics.viewCount'), 'subscriberCount': json_extract_string(doc, '$.statistics.subscriberCount'),
               'hiddenSubscriberCount': CAST(json_extract_string(doc, '$.statistics.hiddenSubscriberCount') AS BOOLEAN),
               'videoCount': json_extract_string(doc, '$.statistics.videoCount')} END AS statistics
FROM lines l JOIN objects o USING (file_id)
WHERE o.loadable
