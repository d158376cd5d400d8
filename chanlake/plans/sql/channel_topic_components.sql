-- Channels joined through shared normalized topics; component = smallest channel id in it.
WITH RECURSIVE
h AS (SELECT DISTINCT * FROM search_hits WHERE rank <= 50 AND channel_id IS NOT NULL),
e AS (
    SELECT DISTINCT channel_id AS c, lower(trim(query, ' ' || chr(9) || chr(10) || chr(13))) AS t FROM h
    WHERE lower(trim(query, ' ' || chr(9) || chr(10) || chr(13))) <> ''
),
nodes AS (SELECT DISTINCT channel_id AS c FROM h),
walk(c, label) AS (
    SELECT c, c FROM nodes
    UNION
    SELECT e2.c, least(w.label, e2.c)
    FROM walk w JOIN e e1 ON e1.c = w.c JOIN e e2 ON e2.t = e1.t
    WHERE w.label < e2.c
),
comp AS (SELECT c, min(label) AS component FROM walk GROUP BY c),
sizes AS (SELECT component, count(*) AS size FROM comp GROUP BY component)
SELECT comp.c AS channel_id, comp.component, sizes.size
FROM comp JOIN sizes USING (component)
