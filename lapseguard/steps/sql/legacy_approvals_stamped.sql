SELECT project, regbody, submissiondate AS submission_date, expirydate AS expiry_date,
       expirystatus, needsattentionsent, criticalsent, 'tester' AS created_by,
       TIMESTAMP '2025-01-01 08:00:00' AS created_at, TIMESTAMP '2025-01-01 08:00:00' AS modified_at
FROM projectbodies
