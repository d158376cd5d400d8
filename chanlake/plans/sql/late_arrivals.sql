-- '.json' objects arriving at least a day after the date in their key.
WITH f AS (
    SELECT file_id, object_key, arrived_at,
           TRY_CAST(regexp_extract(object_key, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) AS DATE) AS snapshot_date,
           row_number() OVER (PARTITION BY object_key ORDER BY arrived_at, file_id) > 1 AS reupload
    FROM snapshot_files WHERE ends_with(object_key, '.json')
)
SELECT file_id, object_key, snapshot_date, arrived_at,
       CAST(date_diff('day', snapshot_date, CAST(timezone('UTC', arrived_at) AS DATE)) AS INTEGER) AS days_late,
       reupload
FROM f
WHERE date_diff('day', snapshot_date, CAST(timezone('UTC', arrived_at) AS DATE)) >= 1
