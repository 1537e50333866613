SELECT created_by, created_by IS NOT DISTINCT FROM 'tester' AS is_run_user, count(*) AS submissions
FROM irb_submissions
GROUP BY created_by
