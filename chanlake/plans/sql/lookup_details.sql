-- Every distinct hit with its catalog record, null when the channel is unknown.
SELECT h.run_id, h.topic_pos, h.rank, h.channel_id, c.id IS NOT NULL AS found,
       c.kind, c.etag, c.snippet, c.contentDetails, c.statistics
FROM (SELECT DISTINCT * FROM search_hits) AS h
LEFT JOIN channel_catalog AS c ON c.id = h.channel_id
