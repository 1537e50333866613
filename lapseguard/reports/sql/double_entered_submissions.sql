SELECT submission_id, min(submission_id) OVER filing AS original_id, count(*) OVER filing AS entries
FROM irb_submissions
WHERE project IS NOT NULL AND regbody IS NOT NULL AND submission_date IS NOT NULL
WINDOW filing AS (
    PARTITION BY project, regbody, submission_date, submission_type, protocol_version,
                 approval_date, expiry_date
)
QUALIFY submission_id <> original_id
