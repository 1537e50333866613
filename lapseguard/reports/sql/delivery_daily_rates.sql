WITH runs AS (
    SELECT rule, as_of, count(*) AS notices, count(*) FILTER (succeeded) AS delivered,
           count(*) FILTER (refused AND NOT succeeded) AS failed,
           count(*) FILTER (NOT refused AND NOT succeeded) AS unconfirmed
    FROM (
        SELECT *, message_id IN (SELECT message_id FROM receipts WHERE ok) AS succeeded,
               message_id IN (SELECT message_id FROM receipts WHERE NOT ok) AS refused
        FROM outbox
        WHERE kind = 'notice'
    )
    GROUP BY ALL
)
SELECT *, (SELECT sum(w.delivered) / sum(w.notices) FROM runs w
           WHERE w.rule = r.rule AND r.as_of - w.as_of BETWEEN 0 AND 6) AS rate_7d
FROM runs r
