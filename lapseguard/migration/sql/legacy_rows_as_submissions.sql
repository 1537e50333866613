-- Without submission_id: which row gets which id is open.
SELECT project, regbody, 'UNKNOWN' AS irb_number, 'Initial' AS submission_type,
       NULL::VARCHAR AS protocol_version, NULL::DATE AS protocol_version_date,
       submissiondate AS submission_date, NULL::DATE AS approval_date, expirydate AS expiry_date,
       expirystatus, needsattentionsent, criticalsent, 'tester' AS created_by,
       TIMESTAMP '2025-01-01 08:00:00' AS created_at, TIMESTAMP '2025-01-01 08:00:00' AS modified_at
FROM projectbodies
