-- The first 50 distinct hits of each run and topic position by rank.
WITH h AS (SELECT DISTINCT * FROM search_hits),
r AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, topic_pos
                                 ORDER BY rank NULLS LAST, searched_at NULLS LAST, channel_id NULLS LAST) AS rn
    FROM h
)
SELECT run_id, topic_pos, query, rank, channel_id, searched_at FROM r WHERE rn <= 50
