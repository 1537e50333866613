SELECT project, submission_id, emailaddress
FROM irb_submissions JOIN projectemails USING (project)
WHERE expirystatus = 'Needs Attention' AND criticalsent = 0
  AND expiry_date - DATE '2025-01-01' <= 31
