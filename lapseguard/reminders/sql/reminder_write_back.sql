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
), cells AS (
    SELECT 'irb_submissions' AS table_name, submission_id AS row_id,
           unnest(['expirystatus', 'needsattentionsent', 'criticalsent']) AS column_name,
           l.expiry_date,
           unnest([l.expirystatus, l.needsattentionsent::VARCHAR, l.criticalsent::VARCHAR])
               AS live_value,
           unnest([s.expirystatus, '1', '1']) AS new_value,
           unnest([(l.expirystatus = 'OK' AND s.expirystatus IN ('Needs Attention', 'Critical')
                    OR l.expirystatus = 'Needs Attention' AND s.expirystatus = 'Critical'),
                   s.needsattentionsent = 1 AND coalesce(l.needsattentionsent, 0) = 0,
                   s.criticalsent = 1 AND coalesce(l.criticalsent, 0) = 0]) AS is_behind
    FROM irb_submissions_later l JOIN stored s USING (submission_id)
    WHERE l.expiry_date IS NOT DISTINCT FROM s.expiry_date
    UNION ALL
    SELECT 'investigators', investigator_id,
           lower(cert) || if(rule = 'cert_first', '_60_day_sent', '_30_day_sent'), l.expiry_date,
           l.sent::VARCHAR, '1', (s.due OR s.sent = 1) AND coalesce(l.sent, 0) = 0
    FROM later_flags l JOIN reminded s USING (investigator_id, rule, cert)
    WHERE l.expiry_date IS NOT DISTINCT FROM s.expiry_date
)
SELECT * EXCLUDE is_behind FROM cells WHERE is_behind
