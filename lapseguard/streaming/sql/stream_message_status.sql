SELECT message_id,
       CASE WHEN bool_or(ok) THEN 'delivered' WHEN bool_or(NOT ok) THEN 'failed' ELSE 'unknown' END
           AS status,
       count(*) AS attempts, max(attempted_at) AS last_attempt_at,
       min(attempted_at) FILTER (ok) AS delivered_at
FROM (SELECT DISTINCT * FROM receipts)
GROUP BY message_id
