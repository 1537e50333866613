SELECT submission_id, expiry_date
FROM irb_submissions
WHERE expirystatus = 'OK' AND needsattentionsent = 0
