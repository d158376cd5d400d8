-- Found channel records tagged with the query of the hit that found them.
SELECT h.run_id, h.topic_pos, h.rank, h.query,
       c.kind, c.etag, c.id, c.snippet, c.contentDetails, c.statistics
FROM (SELECT DISTINCT * FROM search_hits) AS h
JOIN channel_catalog AS c ON c.id = h.channel_id
