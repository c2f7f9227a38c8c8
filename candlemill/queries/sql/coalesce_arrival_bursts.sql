WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY bucket ORDER BY event_time)
              > INTERVAL 300 SECOND AS after_break
    FROM $route_arrival_events WHERE outcome = 'trigger'
)
SELECT bucket, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS triggers,
       count(DISTINCT replace(object_key, '%3D', '=')) AS files,
       first(event_id ORDER BY event_time, event_id) AS first_event_id
FROM (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY bucket ORDER BY event_time) AS burst
    FROM marked
)
GROUP BY bucket, burst
