-- Status of every kept hit (first 50 per topic) of runs with topic text.
WITH runs AS (SELECT DISTINCT run_id FROM collector_runs WHERE topics_text IS NOT NULL),
h AS (SELECT DISTINCT s.* FROM search_hits s JOIN runs USING (run_id)),
k AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, topic_pos
                                     ORDER BY rank NULLS LAST, searched_at NULLS LAST, channel_id NULLS LAST) AS rn
        FROM h) WHERE rn <= 50
),
j AS (
    SELECT k.run_id, k.topic_pos, k.rank, k.query, k.channel_id, c.etag, c.id IS NOT NULL AS found,
           c.statistics.viewCount AS vc, c.statistics.subscriberCount AS sc, c.statistics.videoCount AS nc,
           TRY_CAST(NULLIF(regexp_extract(c.statistics.viewCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS views,
           TRY_CAST(NULLIF(regexp_extract(c.statistics.subscriberCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS subscribers,
           TRY_CAST(NULLIF(regexp_extract(c.statistics.videoCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS videos
    FROM k LEFT JOIN channel_catalog AS c ON c.id = k.channel_id
)
SELECT run_id, topic_pos, rank, query, channel_id, etag,
       CASE WHEN NOT found THEN 'missing_details'
            WHEN (vc IS NOT NULL AND views IS NULL) OR (sc IS NOT NULL AND subscribers IS NULL)
                 OR (nc IS NOT NULL AND videos IS NULL) THEN 'bad_counter'
            WHEN subscribers > 1000 AND views > 10000 AND videos > 10 THEN 'eligible'
            ELSE 'ineligible' END AS status
FROM j
