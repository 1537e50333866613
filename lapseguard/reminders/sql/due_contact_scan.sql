SELECT project, regbody, expiry_date, emailaddress
FROM irb_submissions JOIN projectemails USING (project)
WHERE expirystatus = 'OK' AND needsattentionsent = 0 AND expiry_date - DATE '2025-01-01' <= 61
