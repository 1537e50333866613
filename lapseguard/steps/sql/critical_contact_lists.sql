SELECT project, coalesce(string_agg(emailaddress, ', ' ORDER BY emailaddress), '') AS recipients
FROM projectemails
WHERE project IN (
    SELECT project FROM irb_submissions
    WHERE expirystatus = 'Needs Attention' AND criticalsent = 0
      AND expiry_date - DATE '2025-01-01' <= 31
)
GROUP BY project
