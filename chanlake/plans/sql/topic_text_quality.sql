-- Per run: items, empty, repeated, numbered and padded topic items; exactly 40 topics.
WITH runs AS (
    SELECT DISTINCT run_id, string_split(topics_text, ',') AS parts
    FROM collector_runs WHERE topics_text IS NOT NULL
),
items AS (
    SELECT run_id, parts[p.i] AS item,
           trim(parts[p.i], ' ' || chr(9) || chr(10) || chr(13)) AS trimmed
    FROM runs, generate_series(1, len(parts)) AS p(i)
)
SELECT run_id,
       count(*) AS items,
       count(*) FILTER (WHERE trimmed = '') AS empty,
       count(*) FILTER (WHERE trimmed <> '') - count(DISTINCT lower(trimmed)) FILTER (WHERE trimmed <> '') AS repeated,
       count(*) FILTER (WHERE regexp_matches(trimmed, '^[0-9]+\.')) AS numbered,
       count(*) FILTER (WHERE item <> trimmed) AS padded,
       count(DISTINCT lower(trimmed)) FILTER (WHERE trimmed <> '') = 40 AS exactly_40
FROM items GROUP BY run_id
