-- Per normalized topic: runs, hits, channels, catalog matches and eligible hits.
WITH h AS (
    SELECT DISTINCT * FROM search_hits WHERE rank <= 50
),
t AS (
    SELECT *, lower(trim(query, ' ' || chr(9) || chr(10) || chr(13))) AS topic FROM h
),
c AS (
    SELECT id,
           TRY_CAST(NULLIF(regexp_extract(statistics.viewCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS views,
           TRY_CAST(NULLIF(regexp_extract(statistics.subscriberCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS subscribers,
           TRY_CAST(NULLIF(regexp_extract(statistics.videoCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS videos
    FROM channel_catalog
)
SELECT topic,
       count(DISTINCT run_id) AS runs,
       count(*) AS hits,
       count(DISTINCT channel_id) AS channels,
       count(c.id) AS found,
       count(*) FILTER (WHERE subscribers > 1000 AND views > 10000 AND videos > 10) AS eligible_hits,
       CAST(count(*) FILTER (WHERE subscribers > 1000 AND views > 10000 AND videos > 10) AS DOUBLE) / count(*) AS eligible_rate
FROM t LEFT JOIN c ON c.id = t.channel_id
WHERE topic <> ''
GROUP BY topic
