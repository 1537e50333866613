WITH first_tier AS (
    SELECT *, project IN (SELECT project FROM projectemails) AS has_contact,
           expirystatus = 'OK' AND needsattentionsent = 0
               AND expiry_date - DATE '2025-01-01' <= 61 AS due_first
    FROM irb_submissions
), after_first AS (
    SELECT * REPLACE (if(due_first AND acts, 'Needs Attention', expirystatus) AS expirystatus,
                      if(due_first AND acts, 1, needsattentionsent) AS needsattentionsent)
    FROM (SELECT *, bool_or(due_first AND has_contact) OVER () AS acts FROM first_tier)
), second_tier AS (
    SELECT * EXCLUDE acts, expirystatus = 'Needs Attention' AND criticalsent = 0
               AND expiry_date - DATE '2025-01-01' <= 31 AS due_second
    FROM after_first
), stored AS (
    SELECT * REPLACE (if(due_second AND acts, 'Critical', expirystatus) AS expirystatus,
                      if(due_second AND acts, 1, criticalsent) AS criticalsent)
    FROM (SELECT *, bool_or(due_second AND has_contact) OVER () AS acts FROM second_tier)
), flags AS (
    SELECT investigator_id, trim(email_address, ' ') <> '' AS reachable, rule, horizon,
           unnest(['APL', 'GCP', 'HSP']) AS cert,
           unnest([apl_expiry_date, gcp_expiry_date, hsp_expiry_date]) AS expiry_date,
           unnest(if(horizon = 30, [apl_60_day_sent, gcp_60_day_sent, hsp_60_day_sent],
                                   [apl_30_day_sent, gcp_30_day_sent, hsp_30_day_sent])) AS sent
    FROM investigators, (VALUES ('cert_first', 30), ('cert_final', 7)) rules (rule, horizon)
), reminded AS (
    SELECT *, reachable AND coalesce(sent, 0) = 0
              AND expiry_date - DATE '2025-01-01' BETWEEN 0 AND horizon AS due
    FROM flags
), later_flags AS (
    SELECT investigator_id, trim(email_address, ' ') <> '' AS reachable, rule, horizon,
           unnest(['APL', 'GCP', 'HSP']) AS cert,
           unnest([apl_expiry_date, gcp_expiry_date, hsp_expiry_date]) AS expiry_date,
           unnest(if(horizon = 30, [apl_60_day_sent, gcp_60_day_sent, hsp_60_day_sent],
                                   [apl_30_day_sent, gcp_30_day_sent, hsp_30_day_sent])) AS sent
    FROM investigators_later, (VALUES ('cert_first', 30), ('cert_final', 7)) rules (rule, horizon)
), merged AS (
    SELECT l.project, l.regbody, l.expiry_date,
           if((l.expirystatus = 'OK' AND s.expirystatus IN ('Needs Attention', 'Critical')
               OR l.expirystatus = 'Needs Attention' AND s.expirystatus = 'Critical'),
              s.expirystatus, l.expirystatus) AS expirystatus,
           if(s.needsattentionsent = 1, 1, l.needsattentionsent) AS needsattentionsent,
           if(s.criticalsent = 1, 1, l.criticalsent) AS criticalsent
    FROM irb_submissions_later l LEFT JOIN stored s USING (submission_id, expiry_date)
), later_first_tier AS (
    SELECT *, project IN (SELECT project FROM projectemails) AS has_contact,
           expirystatus = 'OK' AND needsattentionsent = 0
               AND expiry_date - DATE '2025-01-08' <= 61 AS due_first
    FROM merged
), later_after_first AS (
    SELECT * REPLACE (if(due_first AND acts, 'Needs Attention', expirystatus) AS expirystatus,
                      if(due_first AND acts, 1, needsattentionsent) AS needsattentionsent)
    FROM (SELECT *, bool_or(due_first AND has_contact) OVER () AS acts FROM later_first_tier)
), later_second_tier AS (
    SELECT * EXCLUDE acts, expirystatus = 'Needs Attention' AND criticalsent = 0
               AND expiry_date - DATE '2025-01-08' <= 31 AS due_second
    FROM later_after_first
), approvals AS (
    SELECT DATE '2025-01-01' AS as_of, * FROM second_tier
    UNION ALL BY NAME SELECT DATE '2025-01-08' AS as_of, * FROM later_second_tier
)
SELECT DISTINCT as_of, rule, project, regbody, NULL::BIGINT AS investigator_id,
                NULL::VARCHAR AS cert, expiry_date
FROM approvals, (VALUES ('needs_attention'), ('critical')) tiers (rule)
WHERE has_contact AND if(rule = 'critical', due_second, due_first)
UNION ALL
SELECT DATE '2025-01-01', rule, NULL, NULL, investigator_id, cert, expiry_date FROM reminded WHERE due
UNION ALL
SELECT DATE '2025-01-08', rule, NULL, NULL, investigator_id, cert, expiry_date
FROM later_flags
ANTI JOIN (FROM reminded WHERE due OR sent = 1) USING (investigator_id, rule, cert, expiry_date)
WHERE reachable AND coalesce(sent, 0) = 0 AND expiry_date - DATE '2025-01-08' BETWEEN 0 AND horizon
