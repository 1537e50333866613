SELECT *
FROM sample_tracking ANTI JOIN mta_tracking USING (project, mta_institution)
WHERE project IS NOT NULL AND mta_institution IS NOT NULL
