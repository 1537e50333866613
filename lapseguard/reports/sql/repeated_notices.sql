SELECT rule, project, regbody, investigator_id, cert, expiry_date, count(*) AS messages,
       min(as_of) AS first_as_of, max(as_of) AS last_as_of
FROM outbox
WHERE kind = 'notice' AND message_id IN (SELECT message_id FROM receipts WHERE ok)
GROUP BY ALL
HAVING messages > 1
