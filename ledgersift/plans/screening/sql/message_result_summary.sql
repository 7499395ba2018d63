-- uses: replayed_messages
SELECT run, bank, message_type, count(*) AS total,
       count(*) FILTER (outcome = 'SUCCESS') AS succeeded,
       total - succeeded AS failed, coalesce(sum(elapsed_ms), 0)::BIGINT AS elapsed_ms,
       min(created) AS first_created, max(created) AS last_created
FROM replayed_messages GROUP BY run, bank, message_type
