-- The 100 channels found most often, with the runs and normalized topics that found them.
WITH h AS (SELECT DISTINCT * FROM search_hits WHERE channel_id IS NOT NULL),
g AS (
    SELECT channel_id, count(*) AS hits, count(DISTINCT run_id) AS runs,
           count(DISTINCT lower(trim(query, ' ' || chr(9) || chr(10) || chr(13)))) AS topics
    FROM h GROUP BY channel_id
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY hits DESC, channel_id) AS INTEGER) AS rank,
           channel_id, hits, runs, topics
    FROM g
) WHERE rank <= 100
