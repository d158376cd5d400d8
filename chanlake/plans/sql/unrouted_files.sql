-- Objects left in the inbox after routing, with the reason.
WITH f AS (
    SELECT file_id, object_key, arrived_at,
           lead(arrived_at) OVER (PARTITION BY object_key ORDER BY arrived_at, file_id) AS next_arrival
    FROM snapshot_files
),
c AS (
    SELECT DISTINCT f.file_id
    FROM f JOIN job_outcomes e
      ON e.object_key = f.object_key
     AND e.state IN ('SUCCEEDED', 'FAILED')
     AND e.event_time >= f.arrived_at - INTERVAL 10 MINUTE
     AND (f.next_arrival IS NULL OR e.event_time < f.next_arrival - INTERVAL 10 MINUTE)
    WHERE ends_with(f.object_key, '.json')
)
SELECT f.file_id, f.object_key,
       CASE WHEN NOT ends_with(f.object_key, '.json') THEN 'not_json'
            WHEN f.object_key NOT IN (SELECT object_key FROM job_outcomes) THEN 'no_outcome'
            ELSE 'undecided' END AS reason
FROM f WHERE f.file_id NOT IN (SELECT file_id FROM c)
