WITH events AS (
    SELECT DISTINCT event_id, event_time, if(json_valid(payload), payload, NULL) AS body
    FROM arrival_events
),
fields AS (
    SELECT *, json_extract_string(body, '$.Records[0].s3.bucket.name') AS name,
           json_extract_string(body, '$.Records[0].s3.object.key') AS key,
           name IS NOT NULL AND key IS NOT NULL AS readable
    FROM events
)
SELECT event_id, event_time,
       CASE WHEN NOT readable THEN 'error' WHEN starts_with(key, 'raw/') THEN 'trigger'
            ELSE 'ignored' END AS outcome,
       if(readable, name, NULL) AS bucket, if(readable, key, NULL) AS object_key,
       if(readable, json_array_length(body, '$.Records')::INT - 1, NULL) AS skipped_records
FROM fields
