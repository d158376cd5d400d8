-- One final state per object key; repeated deliveries count once.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY event_time DESC, event_id DESC) AS rn
    FROM job_outcomes
),
counts AS (
    SELECT object_key, count(DISTINCT (job_run_id, state, event_time)) AS events,
           count(DISTINCT job_run_id) AS runs
    FROM job_outcomes GROUP BY object_key
)
SELECT r.object_key, r.state AS final_state, r.event_time AS final_time, c.events, c.runs
FROM ranked r JOIN counts c USING (object_key)
WHERE r.rn = 1
