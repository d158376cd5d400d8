-- After loading the first week into an empty table, the leading country by videos and by views.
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
cur AS (SELECT * FROM curated WHERE arrived_at < TIMESTAMPTZ '2026-03-08 00:00:00+00'),
winners AS (
    SELECT query, kind, etag, id, title, description, publishedat, country, defaultlanguage, likes, uploads, viewCount, subscriberCount, hiddenSubscriberCount, videoCount FROM (
        SELECT *, row_number() OVER (PARTITION BY kind, etag, id
                                     ORDER BY arrived_at DESC, file_id DESC, query DESC NULLS LAST, kind DESC NULLS LAST, etag DESC NULLS LAST, id DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST, publishedat DESC NULLS LAST, country DESC NULLS LAST, defaultlanguage DESC NULLS LAST, likes DESC NULLS LAST, uploads DESC NULLS LAST, viewCount DESC NULLS LAST, subscriberCount DESC NULLS LAST, hiddenSubscriberCount DESC NULLS LAST, videoCount DESC NULLS LAST) AS rn
        FROM cur WHERE kind IS NOT NULL AND etag IS NOT NULL AND id IS NOT NULL
    ) WHERE rn = 1
),
target AS (SELECT query, kind, etag, id, title, description, publishedat, country, defaultlanguage, likes, uploads, viewCount, subscriberCount, hiddenSubscriberCount, videoCount FROM warehouse_channels WHERE false),
target_counts AS (
    SELECT kind, etag, id, count(*) AS n FROM target WHERE kind IS NOT NULL AND etag IS NOT NULL AND id IS NOT NULL GROUP BY kind, etag, id
),
result AS (
    SELECT query, kind, etag, id, title, description, publishedat, country, defaultlanguage, likes, uploads, viewCount, subscriberCount, hiddenSubscriberCount, videoCount FROM target t
    WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.kind = t.kind AND w.etag = t.etag AND w.id = t.id)
    UNION ALL
    SELECT w.query, w.kind, w.etag, w.id, w.title, w.description, w.publishedat, w.country, w.defaultlanguage,
           w.likes, w.uploads, w.viewCount, w.subscriberCount, w.hiddenSubscriberCount, w.videoCount
    FROM winners w
    LEFT JOIN target_counts tc ON tc.kind = w.kind AND tc.etag = w.etag AND tc.id = w.id,
    generate_series(1, greatest(coalesce(tc.n, 0), 1)) AS g(i)
    UNION ALL
    SELECT query, kind, etag, id, title, description, publishedat, country, defaultlanguage, likes, uploads, viewCount, subscriberCount, hiddenSubscriberCount, videoCount FROM cur WHERE NOT (kind IS NOT NULL AND etag IS NOT NULL AND id IS NOT NULL)
),
totals AS (
    SELECT country, count(*) AS rows, sum(TRY_CAST(NULLIF(regexp_extract(videoCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT)) AS videos, sum(TRY_CAST(NULLIF(regexp_extract(viewCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT)) AS views
    FROM result GROUP BY country
),
leaders AS (
    SELECT metric, rank, country, total FROM (
        SELECT metric, country, total,
               CAST(row_number() OVER (PARTITION BY metric ORDER BY total DESC, country) AS INTEGER) AS rank
        FROM (SELECT 'videos' AS metric, country, videos AS total FROM totals
              UNION ALL SELECT 'views', country, views FROM totals)
        WHERE country IS NOT NULL AND total IS NOT NULL
    ) WHERE rank <= 1
),
metrics AS (SELECT 'videos' AS metric UNION ALL SELECT 'views')
SELECT m.metric, l.country, l.total FROM metrics m LEFT JOIN leaders l USING (metric)
