-- Channels holding at least half a percent of all recorded hits (repeats counted), exactly.
WITH h AS (SELECT channel_id FROM search_hits WHERE channel_id IS NOT NULL),
c AS (SELECT channel_id, count(*) AS hits_approx FROM h GROUP BY channel_id)
SELECT channel_id, hits_approx FROM c
WHERE hits_approx >= 0.005 * (SELECT count(*) FROM h)
