SELECT rule, date_trunc('hour', attempted_at) AS hour_start, count(*) AS attempts,
       count(*) FILTER (ok) AS succeeded, count(*) FILTER (NOT ok) AS failed
FROM (SELECT DISTINCT * FROM receipts) LEFT JOIN outbox USING (message_id)
WHERE attempted_at IS NOT NULL
GROUP BY ALL
