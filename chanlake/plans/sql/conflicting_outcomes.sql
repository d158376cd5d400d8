-- Object keys with both SUCCEEDED and FAILED events, with the last of them.
WITH e AS (SELECT * FROM job_outcomes WHERE state IN ('SUCCEEDED', 'FAILED')),
g AS (
    SELECT object_key, count(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded,
           count(*) FILTER (WHERE state = 'FAILED') AS failed
    FROM e GROUP BY object_key
),
l AS (
    SELECT object_key, state AS last_state FROM (
        SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY event_time DESC, event_id DESC) AS rn FROM e
    ) WHERE rn = 1
)
SELECT g.object_key, succeeded, failed, last_state
FROM g JOIN l USING (object_key)
WHERE succeeded > 0 AND failed > 0
