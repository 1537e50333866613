SELECT submission_id, TIMESTAMP '2025-01-01 08:00:00' AS run_at,
       date_sub('day', coalesce(modified_at, created_at), run_at) AS days_unchanged
FROM irb_submissions
