SELECT submission_id, expiry_date, latest_submission_id, latest_expiry
FROM (
    SELECT *, first(submission_id) OVER newest AS latest_submission_id,
           first(expiry_date) OVER newest AS latest_expiry
    FROM irb_submissions
    WHERE project IS NOT NULL AND regbody IS NOT NULL AND expiry_date IS NOT NULL
    WINDOW newest AS (PARTITION BY project, regbody ORDER BY expiry_date DESC, submission_id DESC)
)
WHERE latest_expiry > expiry_date
  AND (expirystatus = 'OK' AND needsattentionsent = 0 AND expiry_date - DATE '2025-01-01' <= 61
       OR expirystatus = 'Needs Attention' AND criticalsent = 0
          AND expiry_date - DATE '2025-01-01' <= 31)
