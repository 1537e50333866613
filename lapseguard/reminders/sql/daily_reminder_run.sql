WITH certificates AS (
    SELECT *, 'APL' AS cert, apl_expiry_date AS expiry_date,
           apl_60_day_sent AS first_flag, apl_30_day_sent AS final_flag
    FROM investigators
    UNION ALL SELECT *, 'GCP', gcp_expiry_date, gcp_60_day_sent, gcp_30_day_sent FROM investigators
    UNION ALL SELECT *, 'HSP', hsp_expiry_date, hsp_60_day_sent, hsp_30_day_sent FROM investigators
), first_tier AS (
    SELECT *, EXISTS (FROM projectemails c WHERE c.project = s.project) AS has_contact
    FROM irb_submissions s
    WHERE expirystatus = 'OK' AND needsattentionsent = 0 AND expiry_date - DATE '2025-01-01' <= 61
), first_advanced AS (
    SELECT submission_id AS id FROM first_tier WHERE EXISTS (FROM first_tier WHERE has_contact)
), after_first AS (
    SELECT s.* REPLACE (if(a.id IS NULL, expirystatus, 'Needs Attention') AS expirystatus,
                        if(a.id IS NULL, needsattentionsent, 1) AS needsattentionsent)
    FROM irb_submissions s LEFT JOIN first_advanced a ON a.id = s.submission_id
), second_tier AS (
    SELECT *, EXISTS (FROM projectemails c WHERE c.project = s.project) AS has_contact
    FROM after_first s
    WHERE expirystatus = 'Needs Attention' AND criticalsent = 0
      AND expiry_date - DATE '2025-01-01' <= 31
), taken AS (
    SELECT 'needs_attention' AS rule, * FROM first_tier
    UNION ALL SELECT 'critical', * FROM second_tier
), reminded AS (
    SELECT 'cert_first' AS rule, * FROM certificates
    WHERE coalesce(first_flag, 0) = 0 AND expiry_date - DATE '2025-01-01' BETWEEN 0 AND 30
    UNION ALL
    SELECT 'cert_final', * FROM certificates
    WHERE coalesce(final_flag, 0) = 0 AND expiry_date - DATE '2025-01-01' BETWEEN 0 AND 7
), counts AS (
    SELECT rule,
           count(DISTINCT (project, regbody, expiry_date, needsattentionsent)) FILTER (has_contact)
               AS notices,
           if(bool_or(has_contact), count(*), 0) AS rows_updated
    FROM taken GROUP BY rule
    UNION ALL
    SELECT rule, count(*), count(DISTINCT investigator_id)
    FROM reminded WHERE trim(email_address, ' ') <> '' GROUP BY rule
)
SELECT rule, coalesce(c.notices, 0) AS notices, coalesce(c.rows_updated, 0) AS rows_updated,
       coalesce(c.notices, 0) = 0 AS heartbeat
FROM (VALUES ('needs_attention'), ('critical'), ('cert_first'), ('cert_final')) rules (rule)
LEFT JOIN counts c USING (rule)
