SELECT project, regbody, submission_id, expiry_date, expirystatus
FROM irb_submissions
WHERE project IS NOT NULL AND regbody IS NOT NULL AND expiry_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY project, regbody ORDER BY expiry_date DESC, submission_id DESC
) = 1
