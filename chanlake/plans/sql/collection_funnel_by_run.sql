-- Per run: topics, hits, kept hits (rank up to 50), found, missing, bad counters, eligible.
WITH runs AS (SELECT DISTINCT run_id, topics_text FROM collector_runs),
h AS (SELECT DISTINCT * FROM search_hits),
c AS (
    SELECT id, statistics.viewCount AS vc, statistics.subscriberCount AS sc, statistics.videoCount AS nc,
           TRY_CAST(NULLIF(regexp_extract(statistics.viewCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS views,
           TRY_CAST(NULLIF(regexp_extract(statistics.subscriberCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS subscribers,
           TRY_CAST(NULLIF(regexp_extract(statistics.videoCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS videos
    FROM channel_catalog
),
k AS (
    SELECT h.run_id, c.id IS NOT NULL AS found,
           c.id IS NOT NULL AND ((vc IS NOT NULL AND views IS NULL) OR (sc IS NOT NULL AND subscribers IS NULL)
                                 OR (nc IS NOT NULL AND videos IS NULL)) AS bad,
           subscribers > 1000 AND views > 10000 AND videos > 10 AS elig
    FROM h LEFT JOIN c ON c.id = h.channel_id
    WHERE h.rank <= 50
),
hk AS (SELECT run_id, count(*) AS hits FROM h GROUP BY run_id),
kk AS (
    SELECT run_id, count(*) AS kept, count(*) FILTER (WHERE found) AS found,
           count(*) FILTER (WHERE bad) AS bad_counter,
           count(*) FILTER (WHERE found AND NOT bad AND elig) AS eligible
    FROM k GROUP BY run_id
)
SELECT r.run_id,
       CAST(CASE WHEN topics_text IS NULL THEN 0 ELSE len(string_split(topics_text, ',')) END AS BIGINT) AS topics,
       coalesce(hk.hits, 0) AS hits,
       coalesce(kk.kept, 0) AS kept,
       coalesce(kk.found, 0) AS found,
       coalesce(kk.kept, 0) - coalesce(kk.found, 0) AS missing,
       coalesce(kk.bad_counter, 0) AS bad_counter,
       CASE WHEN topics_text IS NULL THEN 0 ELSE coalesce(kk.eligible, 0) END AS eligible
FROM runs r LEFT JOIN hk USING (run_id) LEFT JOIN kk USING (run_id)
