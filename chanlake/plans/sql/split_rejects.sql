-- Each distinct hit with its reject reason and eligibility.
WITH h AS (SELECT DISTINCT * FROM search_hits),
j AS (
    SELECT h.run_id, h.topic_pos, h.rank, h.channel_id, c.id IS NOT NULL AS found,
           c.statistics.viewCount AS vc, c.statistics.subscriberCount AS sc, c.statistics.videoCount AS nc,
           TRY_CAST(NULLIF(regexp_extract(c.statistics.viewCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS views,
           TRY_CAST(NULLIF(regexp_extract(c.statistics.subscriberCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS subscribers,
           TRY_CAST(NULLIF(regexp_extract(c.statistics.videoCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS videos
    FROM h LEFT JOIN channel_catalog AS c ON c.id = h.channel_id
),
r AS (
    SELECT *,
           CASE WHEN NOT found THEN 'missing_details'
                WHEN (vc IS NOT NULL AND views IS NULL) OR (sc IS NOT NULL AND subscribers IS NULL)
                     OR (nc IS NOT NULL AND videos IS NULL) THEN 'bad_counter' END AS reason
    FROM j
)
SELECT run_id, topic_pos, rank, channel_id, reason,
       reason IS NULL AND coalesce(subscribers > 1000 AND views > 10000 AND videos > 10, false) AS eligible
FROM r
