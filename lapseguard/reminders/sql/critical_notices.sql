WITH pairs AS (
    SELECT s.project, s.regbody, s.expiry_date, s.needsattentionsent, c.emailaddress
    FROM irb_submissions s JOIN projectemails c USING (project)
    WHERE expirystatus = 'Needs Attention' AND criticalsent = 0
      AND expiry_date - DATE '2025-01-01' <= 31
), lists AS (
    SELECT project, regbody, expiry_date,
           string_agg(emailaddress, ', ' ORDER BY emailaddress) AS contacts
    FROM pairs
    GROUP BY ALL
)
SELECT 'notice' AS kind, n.*, concat_ws(', ', l.contacts, 'admin@example.org') AS recipients,
       'Urgent: an ethics approval is running out' AS subject,
       concat('Study: ', n.project, E'\nBoard: ', n.regbody, E'\nApproved until: ', n.expiry_date,
              E'\n\nWork on the study has to stop after that date. File the renewal today.\n')
           AS body
FROM (SELECT DISTINCT project, regbody, expiry_date, needsattentionsent FROM pairs) n
JOIN lists l ON l.project = n.project AND l.regbody IS NOT DISTINCT FROM n.regbody
            AND l.expiry_date = n.expiry_date
UNION ALL
SELECT 'heartbeat', NULL, NULL, NULL, NULL, 'monitor@example.org', 'Quiet day for critical',
       E'Rule critical ran for 2025-01-01, and no notice went out.\n'
WHERE NOT EXISTS (FROM pairs)
