-- Catalog counters parsed as signed 64-bit integers: optional sign, ASCII digits,
-- surrounding white space ignored; anything else is null.
SELECT id,
       statistics.viewCount AS viewCount,
       statistics.subscriberCount AS subscriberCount,
       statistics.videoCount AS videoCount,
       TRY_CAST(NULLIF(regexp_extract(statistics.viewCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS views,
       TRY_CAST(NULLIF(regexp_extract(statistics.subscriberCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS subscribers,
       TRY_CAST(NULLIF(regexp_extract(statistics.videoCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS videos
FROM channel_catalog
