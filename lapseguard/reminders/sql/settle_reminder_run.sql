WITH successes AS (
    FROM run_receipts WHERE ok AND as_of = DATE '2025-01-01'
), taken AS (
    SELECT 'needs_attention' AS rule, * FROM irb_submissions
    WHERE expirystatus = 'OK' AND needsattentionsent = 0 AND expiry_date - DATE '2025-01-01' <= 61
    UNION ALL
    SELECT 'critical', * FROM irb_submissions
    WHERE expirystatus = 'Needs Attention' AND criticalsent = 0
      AND expiry_date - DATE '2025-01-01' <= 31
), submissions AS (
    SELECT *, EXISTS (FROM projectemails c WHERE c.project = t.project) AND EXISTS (
        FROM successes s WHERE s.rule = t.rule AND s.project = t.project
        AND s.regbody IS NOT DISTINCT FROM t.regbody AND s.expiry_date = t.expiry_date
    ) AS delivered
    FROM taken t
), flags AS (
    SELECT investigator_id, trim(email_address, ' ') <> '' AS reachable, rule, horizon,
           unnest(['APL', 'GCP', 'HSP']) AS cert,
           unnest([apl_expiry_date, gcp_expiry_date, hsp_expiry_date]) AS expiry_date,
           unnest(if(horizon = 30, [apl_60_day_sent, gcp_60_day_sent, hsp_60_day_sent],
                                   [apl_30_day_sent, gcp_30_day_sent, hsp_30_day_sent])) AS sent
    FROM investigators, (VALUES ('cert_first', 30), ('cert_final', 7)) rules (rule, horizon)
), certificates AS (
    SELECT *, EXISTS (
        FROM successes s WHERE s.rule = f.rule AND s.investigator_id = f.investigator_id
        AND s.cert = f.cert AND s.expiry_date = f.expiry_date
    ) AS delivered
    FROM flags f
    WHERE reachable AND coalesce(sent, 0) = 0
      AND expiry_date - DATE '2025-01-01' BETWEEN 0 AND horizon
)
SELECT rule, submission_id AS row_id, NULL::VARCHAR AS cert, delivered,
       (bool_or(delivered) OVER (PARTITION BY rule))::INTEGER AS flag
FROM submissions
UNION ALL
SELECT rule, investigator_id, cert, delivered, if(delivered, 1, sent) FROM certificates
