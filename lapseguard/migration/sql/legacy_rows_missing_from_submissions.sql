-- Without submission_id: which row gets which id is open.
SELECT project, regbody, 'UNKNOWN' AS irb_number, 'Initial' AS submission_type,
       submissiondate AS submission_date, expirydate AS expiry_date,
       expirystatus, needsattentionsent, criticalsent
FROM projectbodies ANTI JOIN irb_submissions USING (project, regbody)
