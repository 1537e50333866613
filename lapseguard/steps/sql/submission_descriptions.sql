SELECT submission_id,
       concat(project, ' at ', regbody, ', approved until ', expiry_date) AS description
FROM irb_submissions
