SELECT project, regbody, submissiondate AS submission_date, expirydate AS expiry_date,
       expirystatus, needsattentionsent, criticalsent
FROM projectbodies
