WITH events AS (
    SELECT message_id, 'queued' AS event, queued_at AS logged_at, NULL::VARCHAR AS error FROM outbox
    UNION ALL
    SELECT message_id, if(kind = 'heartbeat', 'heartbeat_', '') || if(ok, 'sent', 'failed'),
           attempted_at, if(ok, NULL, error)
    FROM (SELECT DISTINCT * FROM receipts WHERE ok IS NOT NULL) JOIN outbox USING (message_id)
)
SELECT message_id, rule, event, logged_at, strftime(logged_at, '%Y-%m-%d %H:%M:%S') AS logged_text,
       coalesce(list_aggregate(recipients, 'string_agg', ';'), '') AS recipients, error
FROM events JOIN outbox USING (message_id)
