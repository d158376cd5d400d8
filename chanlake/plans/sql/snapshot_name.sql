-- Snapshot name of each run: the UTC date collection ended (else started), as YYYY-MM-DD.json.
WITH r AS (SELECT DISTINCT run_id, collector, started_at, finished_at FROM collector_runs)
SELECT run_id,
       strftime(CAST(timezone('UTC', coalesce(finished_at, started_at)) AS DATE), '%Y-%m-%d') || '.json' AS name,
       collector || '/' || strftime(CAST(timezone('UTC', coalesce(finished_at, started_at)) AS DATE), '%Y-%m-%d') || '.json' AS object_key
FROM r
