-- Per collector and day: runs, collection minutes, distinct hits and uploaded snapshots.
WITH runs AS (SELECT DISTINCT run_id, collector, run_date, started_at, finished_at FROM collector_runs),
h AS (SELECT run_id, count(*) AS n FROM (SELECT DISTINCT * FROM search_hits) GROUP BY run_id),
u AS (SELECT run_id, count(*) AS n FROM snapshot_files WHERE object_key LIKE '%.json' GROUP BY run_id)
SELECT collector, run_date, count(*) AS runs,
       sum(CASE WHEN finished_at IS NOT NULL
                THEN (epoch_us(finished_at) - epoch_us(started_at)) / 60000000.0 END) AS minutes,
       CAST(coalesce(sum(h.n), 0) AS BIGINT) AS hits,
       CAST(coalesce(sum(u.n), 0) AS BIGINT) AS uploads
FROM runs LEFT JOIN h USING (run_id) LEFT JOIN u USING (run_id)
GROUP BY collector, run_date
