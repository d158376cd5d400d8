-- For each normalized topic, the five others with the highest Jaccard similarity of found channels.
WITH h AS (SELECT DISTINCT * FROM search_hits WHERE rank <= 50 AND channel_id IS NOT NULL),
t AS (
    SELECT DISTINCT lower(trim(query, ' ' || chr(9) || chr(10) || chr(13))) AS topic, channel_id FROM h
    WHERE lower(trim(query, ' ' || chr(9) || chr(10) || chr(13))) <> ''
),
sizes AS (SELECT topic, count(*) AS n FROM t GROUP BY topic),
common AS (
    SELECT a.topic AS a, b.topic AS b, count(*) AS common
    FROM t a JOIN t b ON a.channel_id = b.channel_id AND a.topic <> b.topic
    GROUP BY a.topic, b.topic
),
j AS (
    SELECT a, b, common, CAST(common AS DOUBLE) / (sa.n + sb.n - common) AS jaccard
    FROM common JOIN sizes sa ON sa.topic = a JOIN sizes sb ON sb.topic = b
)
SELECT a AS topic, CAST(rank AS INTEGER) AS rank, b AS other, common, jaccard FROM (
    SELECT *, row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, b) AS rank FROM j
) WHERE rank <= 5
