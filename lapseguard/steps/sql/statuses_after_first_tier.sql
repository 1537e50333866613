SELECT submission_id, if(due, 'Needs Attention', expirystatus) AS expirystatus,
       if(due, 1, needsattentionsent) AS needsattentionsent
FROM (
    SELECT *, expirystatus = 'OK' AND needsattentionsent = 0
              AND expiry_date - DATE '2025-01-01' <= 61 AS due
    FROM irb_submissions
)
