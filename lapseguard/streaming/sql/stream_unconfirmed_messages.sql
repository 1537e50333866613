SELECT o.message_id, rule, queued_at, if(bool_or(NOT ok), 'failed', 'silent') AS reason
FROM outbox o
LEFT JOIN receipts r
       ON r.message_id = o.message_id
      AND attempted_at BETWEEN queued_at AND queued_at + INTERVAL 1 HOUR
GROUP BY o.message_id, rule, queued_at
HAVING bool_or(ok) IS NOT TRUE
