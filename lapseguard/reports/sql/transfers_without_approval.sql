FROM (
    SELECT m.*,
           (SELECT max(expiry_date) FROM irb_submissions s
            WHERE s.project = m.project AND s.regbody = m.regbody) AS last_expiry,
           (SELECT count(*) FROM sample_tracking s
            WHERE s.project = m.project AND s.mta_institution = m.mta_institution) AS samples
    FROM (SELECT DISTINCT project, mta_institution, regbody FROM mta_tracking) m
    WHERE project IS NOT NULL AND mta_institution IS NOT NULL AND regbody IS NOT NULL
)
WHERE last_expiry IS NULL OR last_expiry < DATE '2025-01-01'
