WITH judged AS (
    SELECT lower(trim(recipients[1], ' ')) AS address, queued_at, message_id,
           message_id IN (SELECT message_id FROM receipts WHERE ok) AS delivered
    FROM outbox
    WHERE kind = 'notice' AND rule IN ('cert_first', 'cert_final') AND address <> ''
      AND message_id IN (SELECT message_id FROM receipts WHERE ok IS NOT NULL)
), marked AS (
    SELECT *, NOT bool_or(delivered) OVER (
                  PARTITION BY address ORDER BY queued_at DESC, message_id DESC
              ) AS in_streak
    FROM judged
)
SELECT address, count(*) FILTER (in_streak) AS streak,
       min(queued_at) FILTER (in_streak) AS failing_since,
       max(queued_at) FILTER (delivered) AS last_delivered_at
FROM marked
GROUP BY address
HAVING streak >= 2
