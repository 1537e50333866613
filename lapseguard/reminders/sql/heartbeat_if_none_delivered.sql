SELECT rule, as_of, count(*) FILTER (kind = 'notice') AS notices,
       count(*) FILTER (kind = 'notice' AND arrived) AS delivered,
       if(delivered = 0, 'monitor@example.org', NULL) AS heartbeat_to
FROM (SELECT *, message_id IN (SELECT message_id FROM receipts WHERE ok) AS arrived FROM outbox)
WHERE rule IN ('cert_first', 'cert_final')
GROUP BY rule, as_of
