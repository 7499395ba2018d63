SELECT message_key, h.* REPLACE (upper(trim(h.term, ' ')) AS term)
FROM (SELECT *, unnest(hits) AS h FROM payment_message)
WHERE strftime(created, '%Y%m') = '202606'
