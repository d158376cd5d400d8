-- Catalog channels whose lower-cased title + ' ' + description contains a run's
-- normalized topic; title matches first, then id; 50 per topic.
WITH runs AS (
    SELECT DISTINCT run_id, string_split(topics_text, ',') AS parts
    FROM collector_runs WHERE topics_text IS NOT NULL
),
items AS (
    SELECT run_id, CAST(p.i - 1 AS INTEGER) AS topic_pos, parts[p.i] AS query,
           lower(trim(parts[p.i], ' ' || chr(9) || chr(10) || chr(13))) AS term
    FROM runs, generate_series(1, len(parts)) AS p(i)
),
firsts AS (
    SELECT run_id, term, min(topic_pos) AS topic_pos FROM items WHERE term <> '' GROUP BY run_id, term
),
per_run AS (
    SELECT f.run_id, f.term, f.topic_pos, i.query
    FROM firsts f JOIN items i ON i.run_id = f.run_id AND i.topic_pos = f.topic_pos
),
terms AS (SELECT DISTINCT term FROM per_run),
m AS (
    SELECT t.term, c.id AS channel_id,
           contains(lower(coalesce(c.snippet.title, '')), t.term) AS title_hit
    FROM terms t JOIN channel_catalog c
      ON contains(lower(coalesce(c.snippet.title, '') || ' ' || coalesce(c.snippet.description, '')), t.term)
),
ranked AS (
    SELECT term, channel_id,
           row_number() OVER (PARTITION BY term ORDER BY title_hit DESC, channel_id) AS rank
    FROM m
)
SELECT p.run_id, p.topic_pos, p.query, CAST(r.rank AS INTEGER) AS rank, r.channel_id
FROM per_run p JOIN ranked r USING (term)
WHERE r.rank <= 50
