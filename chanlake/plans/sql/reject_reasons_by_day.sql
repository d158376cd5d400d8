-- Daily counts of rejected hits (rank up to 50) by reason.
WITH h AS (SELECT DISTINCT * FROM search_hits WHERE rank <= 50),
j AS (
    SELECT h.run_id, h.channel_id, c.id IS NOT NULL AS found,
           c.statistics.viewCount AS vc, c.statistics.subscriberCount AS sc, c.statistics.videoCount AS nc,
           TRY_CAST(NULLIF(regexp_extract(c.statistics.viewCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS views,
           TRY_CAST(NULLIF(regexp_extract(c.statistics.subscriberCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS subscribers,
           TRY_CAST(NULLIF(regexp_extract(c.statistics.videoCount, '^ *([+-]?[0-9]+) *$', 1), '') AS BIGINT) AS videos
    FROM h LEFT JOIN channel_catalog c ON c.id = h.channel_id
),
r AS (
    SELECT run_id, channel_id,
           CASE WHEN NOT found THEN 'missing_details'
                WHEN (vc IS NOT NULL AND views IS NULL) OR (sc IS NOT NULL AND subscribers IS NULL)
                     OR (nc IS NOT NULL AND videos IS NULL) THEN 'bad_counter' END AS reason
    FROM j
),
runs AS (SELECT DISTINCT run_id, run_date FROM collector_runs)
SELECT runs.run_date, reason, count(*) AS rejects, count(DISTINCT channel_id) AS channels
FROM r JOIN runs USING (run_id)
WHERE reason IS NOT NULL
GROUP BY runs.run_date, reason
