WITH errors AS (
  SELECT *, unnest([5, 60]) AS window_minutes,
         trim(regexp_replace(props, '[\r\n]+', ' ', 'g'), ' ') AS message
  FROM events WHERE event_type = 'error' AND ts IS NOT NULL
), windows AS (
  SELECT window_minutes, time_bucket(to_minutes(window_minutes), ts) AS window_start,
         if(count(*) > 5, 'Critical', 'Warning') AS status, count(*) AS error_count,
         list({TimeCreated: strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), Id: event_id,
               ProviderName: user_id, Message: message}
              ORDER BY ts DESC, event_id DESC, user_id DESC, message DESC)[:10] AS newest
  FROM errors GROUP BY 1, 2
)
SELECT * EXCLUDE (newest), array_to_string([e.Id FOR e IN newest], ',') AS newest_ids,
       to_json({Status: status, ErrorCount: error_count, CheckWindow: window_minutes || ' minutes',
                "Timestamp": strftime(window_start + to_minutes(window_minutes),
                                      '%Y-%m-%dT%H:%M:%S.%f'),
                Errors: newest})::VARCHAR AS digest
FROM windows
