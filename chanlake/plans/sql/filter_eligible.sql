-- Catalog channels whose three parsed counters strictly exceed 1000, 10000 and 10.
WITH p AS (
    SELECT id,
           TRY_CAST(NULLIF(regexp_extract(statistics.subscriberCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS subscribers,
           TRY_CAST(NULLIF(regexp_extract(statistics.viewCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS views,
           TRY_CAST(NULLIF(regexp_extract(statistics.videoCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS videos
    FROM channel_catalog
)
SELECT id, subscribers, views, videos FROM p
WHERE subscribers > 1000 AND views > 10000 AND videos > 10
