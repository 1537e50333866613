SELECT submission_id, regbody
FROM irb_submissions ANTI JOIN regbodies USING (regbody)
WHERE regbody IS NOT NULL
