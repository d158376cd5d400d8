-- Topic items of each run: split on commas, 0-based position, consumed last to first.
WITH runs AS (
    SELECT DISTINCT run_id, string_split(topics_text, ',') AS parts
    FROM collector_runs WHERE topics_text IS NOT NULL
)
SELECT run_id, CAST(p.i - 1 AS INTEGER) AS topic_pos, parts[p.i] AS query,
       CAST(len(parts) - p.i + 1 AS INTEGER) AS consume_order
FROM runs, generate_series(1, len(parts)) AS p(i)
