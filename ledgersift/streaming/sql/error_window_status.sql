WITH windows AS (
  SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 5 MINUTE)) AS window_start
  FROM (SELECT DISTINCT ts::DATE::TIMESTAMP AS day FROM events WHERE ts IS NOT NULL)
), errors AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, ts, event_id
  FROM events WHERE event_type = 'error'
)
SELECT window_start, count(ts) AS error_count,
       CASE WHEN error_count >= 5 THEN 'CRITICAL' WHEN error_count >= 1 THEN 'WARNING' ELSE 'OK' END
         AS status,
       (error_count >= 5)::INT + (error_count >= 1)::INT AS status_code,
       max(ts) AS latest_ts, last(event_id ORDER BY ts, event_id) AS latest_event_id
FROM windows LEFT JOIN errors USING (window_start)
GROUP BY window_start
