SELECT submission_id,
       CASE WHEN expirystatus = 'OK' AND needsattentionsent = 0
                 AND expiry_date - DATE '2025-01-01' <= 61 THEN 'needs_attention'
            WHEN expirystatus = 'Needs Attention' AND criticalsent = 0
                 AND expiry_date - DATE '2025-01-01' <= 31 THEN 'critical'
       END AS rule,
       project, expiry_date,
       CASE WHEN project IS NULL THEN 'no_project'
            WHEN usable IS NULL THEN 'no_contact'
            WHEN usable = 0 THEN 'blank_contacts'
       END AS reason
FROM irb_submissions
LEFT JOIN (
    SELECT project, count(*) FILTER (trim(emailaddress, ' ') <> '') AS usable
    FROM projectemails GROUP BY project
) USING (project)
WHERE rule IS NOT NULL AND reason IS NOT NULL
