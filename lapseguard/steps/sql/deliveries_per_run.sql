SELECT rule, as_of, count(*) FILTER (kind = 'notice') AS notices,
       count(*) FILTER (kind = 'notice' AND arrived) AS delivered,
       count(*) FILTER (kind = 'heartbeat') AS heartbeats
FROM (SELECT *, message_id IN (SELECT message_id FROM receipts WHERE ok) AS arrived FROM outbox)
GROUP BY rule, as_of
