-- How the ASCII rule drops records, by declared language and country.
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
flat AS (
    SELECT l.file_id,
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
    FROM lines l JOIN objects o USING (file_id) WHERE o.loadable
)
SELECT defaultlanguage, country, count(*) AS records,
       count(*) FILTER (WHERE description IS NOT NULL AND NOT regexp_matches(description, '[^\x00-\x7F]')) AS kept,
       count(*) FILTER (WHERE description IS NULL) AS dropped_null,
       count(*) FILTER (WHERE description IS NOT NULL AND regexp_matches(description, '[^\x00-\x7F]')) AS dropped_non_ascii,
       CAST(count(*) FILTER (WHERE description IS NOT NULL AND NOT regexp_matches(description, '[^\x00-\x7F]')) AS DOUBLE) / count(*) AS kept_share
FROM flat GROUP BY defaultlanguage, country
