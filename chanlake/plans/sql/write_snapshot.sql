-- The records written as dated snapshots: each run's eligible records with its collector.
WITH runs AS (
    SELECT DISTINCT run_id, collector, CAST(timezone('UTC', coalesce(finished_at, started_at)) AS DATE) AS snapshot_date
    FROM collector_runs WHERE topics_text IS NOT NULL
),
h AS (SELECT DISTINCT s.* FROM search_hits s WHERE s.run_id IN (SELECT run_id FROM runs)),
k AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, topic_pos
                                     ORDER BY rank NULLS LAST, searched_at NULLS LAST, channel_id NULLS LAST) AS rn
        FROM h) WHERE rn <= 50
),
j AS (
    SELECT k.run_id, k.query, c.kind, c.etag, c.id, c.snippet, c.contentDetails, c.statistics,
           TRY_CAST(NULLIF(regexp_extract(c.statistics.viewCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS views,
           TRY_CAST(NULLIF(regexp_extract(c.statistics.subscriberCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS subscribers,
           TRY_CAST(NULLIF(regexp_extract(c.statistics.videoCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS videos
    FROM k JOIN channel_catalog AS c ON c.id = k.channel_id
)
SELECT runs.collector, runs.snapshot_date, query, kind, etag, id, snippet, contentDetails, statistics
FROM j JOIN runs USING (run_id)
WHERE subscribers > 1000 AND views > 10000 AND videos > 10
