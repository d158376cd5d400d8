-- Channels found under two or more distinct query texts within one run.
WITH h AS (SELECT DISTINCT * FROM search_hits WHERE rank <= 50 AND channel_id IS NOT NULL)
SELECT run_id, channel_id, count(DISTINCT query) AS topics, count(*) AS hits,
       list_sort(list(DISTINCT query)) AS queries
FROM h GROUP BY run_id, channel_id
HAVING count(DISTINCT query) >= 2
