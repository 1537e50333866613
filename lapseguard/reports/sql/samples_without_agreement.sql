SELECT project, mta_institution, count(*) AS samples, count(DISTINCT sample_type) AS sample_types,
       EXISTS (FROM mta_tracking m WHERE m.project = s.project) AS project_has_agreement
FROM sample_tracking s ANTI JOIN mta_tracking USING (project, mta_institution)
WHERE project IS NOT NULL AND mta_institution IS NOT NULL
GROUP BY project, mta_institution
