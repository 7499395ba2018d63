-- uses: replayed_messages
SELECT live.run, base_reference, count(message_key) AS sent,
       count(*) FILTER (outcome = 'SUCCESS') AS succeeded,
       if(succeeded > 1, 'REPEATED', if(sent > 0, 'FAILED', 'NOT_SENT')) AS gap
FROM (
  SELECT DISTINCT upper(rtrim(reference, ' ')) AS base_reference, unnest(['A', 'B']) AS run
  FROM payment_message WHERE strftime(created, '%Y%m') = '202606' AND trim(reference, ' ') <> ''
) live
LEFT JOIN replayed_messages r
  ON r.run = live.run AND left(upper(rtrim(r.reference, ' ')), -1) = base_reference
GROUP BY live.run, base_reference
HAVING succeeded <> 1
