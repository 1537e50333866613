SELECT DISTINCT project, regbody, expiry_date, needsattentionsent,
       count(*) OVER (PARTITION BY project, regbody, expiry_date) AS submissions
FROM irb_submissions
WHERE expirystatus = 'Needs Attention' AND criticalsent = 0
  AND expiry_date - DATE '2025-01-01' <= 31
