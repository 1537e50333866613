SELECT project, 'Does not Exist' AS regulatory_binder_status FROM projects
UNION ALL
SELECT DISTINCT project, NULL
FROM projectemails ANTI JOIN projects USING (project)
WHERE project IS NOT NULL
