WITH last_attempts AS (
    SELECT *, count(*) OVER message AS attempts, bool_or(NOT ok) OVER message AS refused
    FROM (SELECT DISTINCT * FROM receipts)
    WINDOW message AS (PARTITION BY message_id)
    QUALIFY row_number() OVER (
        PARTITION BY message_id ORDER BY attempted_at DESC NULLS LAST, error DESC NULLS LAST
    ) = 1
)
SELECT message_id, rule, as_of, if(refused, 'failed', 'unconfirmed') AS state,
       coalesce(attempts, 0) AS attempts, attempted_at AS last_attempt_at, error AS last_error
FROM outbox LEFT JOIN last_attempts USING (message_id)
WHERE kind = 'notice' AND message_id NOT IN (SELECT message_id FROM receipts WHERE ok)
