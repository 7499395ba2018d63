-- Singapore has been eight hours ahead of UTC since 1982.
SELECT (created + INTERVAL 8 HOUR)::DATE AS local_day, bank, count(*) AS messages,
       count(*) FILTER (len(hits) > 0) AS alerted_messages,
       coalesce(sum(len(hits)), 0)::BIGINT AS alerts,
       count(*) FILTER (outcome = 'FAILED' AND elapsed_ms >= 60000) AS timeouts
FROM payment_message WHERE created IS NOT NULL
GROUP BY local_day, bank
