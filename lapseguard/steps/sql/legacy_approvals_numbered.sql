SELECT row_number() OVER (
           ORDER BY project NULLS FIRST, regbody NULLS FIRST, submissiondate NULLS FIRST,
                    expirydate NULLS FIRST, expirystatus NULLS FIRST,
                    needsattentionsent NULLS FIRST, criticalsent NULLS FIRST
       ) AS submission_id,
       project, regbody, submissiondate AS submission_date, expirydate AS expiry_date,
       expirystatus, needsattentionsent, criticalsent
FROM projectbodies
