WITH pairs AS (
    FROM irb_submissions JOIN projectemails USING (project)
    WHERE expirystatus = 'Needs Attention' AND criticalsent = 0
      AND expiry_date - DATE '2025-01-01' <= 31
)
SELECT project, regbody, expiry_date,
       unnest(list(DISTINCT needsattentionsent)) AS needsattentionsent,
       count(DISTINCT submission_id) AS submissions,
       coalesce(string_agg(emailaddress, ', ' ORDER BY emailaddress), '') AS recipients
FROM pairs
GROUP BY project, regbody, expiry_date
