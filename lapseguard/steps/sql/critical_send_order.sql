SELECT DISTINCT dense_rank() OVER (ORDER BY expiry_date, project NULLS FIRST, regbody NULLS FIRST)
           AS send_position,
       project, regbody, expiry_date
FROM irb_submissions
WHERE expirystatus = 'Needs Attention' AND criticalsent = 0
  AND expiry_date - DATE '2025-01-01' <= 31
