WITH pairs AS (
    SELECT s.project, s.regbody, s.expiry_date, c.emailaddress
    FROM irb_submissions s JOIN projectemails c USING (project)
    WHERE expirystatus = 'OK' AND needsattentionsent = 0 AND expiry_date - DATE '2025-01-01' <= 61
)
SELECT 'notice' AS kind, project, regbody, expiry_date,
       concat_ws(', ', string_agg(emailaddress, ', ' ORDER BY emailaddress), 'admin@example.org')
           AS recipients,
       'Time to renew an ethics approval' AS subject,
       concat('Study: ', project, E'\nBoard: ', regbody, E'\nApproved until: ', expiry_date,
              E'\n\n',
              E'Start the renewal now, so that the board has time to decide before that date.\n')
           AS body
FROM pairs
GROUP BY project, regbody, expiry_date
UNION ALL
SELECT 'heartbeat', NULL, NULL, NULL, 'monitor@example.org', 'Quiet day for needs_attention',
       E'Rule needs_attention ran for 2025-01-01, and no notice went out.\n'
WHERE NOT EXISTS (FROM pairs)
