-- Per collector: seconds from the end of a run to its snapshot's first arrival.
WITH runs AS (SELECT DISTINCT run_id, collector, finished_at FROM collector_runs WHERE finished_at IS NOT NULL),
f AS (SELECT run_id, min(arrived_at) AS first_arrival FROM snapshot_files WHERE object_key LIKE '%.json' GROUP BY run_id),
l AS (
    SELECT collector, (epoch_us(first_arrival) - epoch_us(finished_at)) / 1000000.0 AS latency
    FROM runs JOIN f USING (run_id)
)
SELECT collector, count(*) AS runs, avg(latency) AS avg_latency_s,
       CAST(floor(max(latency)) AS BIGINT) AS max_latency_s
FROM l GROUP BY collector
