-- Per run: topic failure, crash, uploads, late upload and whether an upload loaded.
WITH runs AS (SELECT DISTINCT run_id, collector, run_date, topics_text, finished_at FROM collector_runs),
f AS (
    SELECT file_id, object_key, arrived_at, run_id,
           lead(arrived_at) OVER (PARTITION BY object_key ORDER BY arrived_at, file_id) AS next_arrival
    FROM snapshot_files
),
c AS (
    SELECT f.file_id, e.state, e.event_time, e.event_id
    FROM f JOIN job_outcomes e
      ON e.object_key = f.object_key
     AND e.state IN ('SUCCEEDED', 'FAILED')
     AND e.event_time >= f.arrived_at - INTERVAL 10 MINUTE
     AND (f.next_arrival IS NULL OR e.event_time < f.next_arrival - INTERVAL 10 MINUTE)
    WHERE ends_with(f.object_key, '.json')
),
d AS (
    SELECT file_id, state FROM (
        SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY event_time DESC, event_id DESC) AS rn FROM c
    ) WHERE rn = 1
),
u AS (
    SELECT f.run_id, count(*) AS uploads,
           bool_or(CAST(timezone('UTC', f.arrived_at) AS DATE) > r.run_date) AS late,
           bool_or(coalesce(d.state = 'SUCCEEDED', false)) AS loaded_ok
    FROM f JOIN runs r USING (run_id) LEFT JOIN d USING (file_id)
    WHERE ends_with(f.object_key, '.json')
    GROUP BY f.run_id
)
SELECT r.run_id, r.collector, r.run_date, r.topics_text IS NULL AS no_topics, r.finished_at IS NULL AS crashed,
       coalesce(u.uploads, 0) AS uploads, coalesce(u.late, false) AS late, coalesce(u.loaded_ok, false) AS loaded_ok
FROM runs r LEFT JOIN u USING (run_id)
