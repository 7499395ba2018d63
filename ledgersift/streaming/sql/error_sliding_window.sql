WITH errors AS (
  SELECT ts, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket FROM events
  WHERE event_type = 'error' AND ts IS NOT NULL
    AND (try(json_extract(props, '$.k'))::VARCHAR IN ('10', '16')) IS NOT TRUE
)
SELECT window_start, window_start + INTERVAL 6 MINUTE AS window_end, count(*) AS error_count,
       if(error_count >= 5, 'CRITICAL', 'WARNING') AS status
FROM (SELECT ts, unnest([bucket, bucket - INTERVAL 5 MINUTE]) AS window_start FROM errors)
WHERE ts < window_start + INTERVAL 6 MINUTE
GROUP BY window_start
