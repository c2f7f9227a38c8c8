-- Distinct events that announce a landed file.
SELECT event_id, event_time, file.data_particao AS data_particao, file.ticker AS ticker
FROM (
    SELECT *, regexp_extract(
        replace(object_key, '%3D', '='),
        '^raw/data_particao=([^/]+)/ticker=([^/]+)/dados\.parquet$',
        ['data_particao', 'ticker']) AS file
    FROM $route_arrival_events
)
WHERE file.ticker <> ''
