WITH due AS (
    SELECT project, regbody, expiry_date, rule, expiry_date - horizon AS due_on,
           coalesce(bool_or(if(rule = 'critical', criticalsent, needsattentionsent) = 1), false)
               AS flagged
    FROM irb_submissions, (VALUES ('needs_attention', 61), ('critical', 31)) tiers (rule, horizon)
    WHERE project IS NOT NULL
    GROUP BY ALL
), notices AS (
    SELECT project, regbody, expiry_date, rule,
           min(as_of) FILTER (message_id IN (SELECT message_id FROM receipts WHERE ok)) AS arrived
    FROM outbox WHERE kind = 'notice'
    GROUP BY ALL
)
SELECT d.project, d.regbody, d.expiry_date, d.rule, due_on,
       CASE WHEN arrived IS NOT NULL THEN 'delivered'
            WHEN n.rule IS NULL THEN 'never_queued' ELSE 'undelivered' END AS outcome,
       (arrived - due_on)::INTEGER AS days_late, flagged
FROM due d
LEFT JOIN notices n ON n.project = d.project AND n.regbody IS NOT DISTINCT FROM d.regbody
                   AND n.expiry_date = d.expiry_date AND n.rule = d.rule
WHERE due_on BETWEEN (SELECT min(as_of) FROM outbox) AND (SELECT max(as_of) FROM outbox)
