SELECT date_trunc('hour', event_time) AS hour_start, outcome, count(*) AS notices,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM $route_arrival_events GROUP BY ALL
