WITH parents (source_table, value) AS (
    SELECT 'projects', project FROM projects
    UNION ALL SELECT 'regbodies', regbody FROM regbodies
    UNION ALL SELECT 'emails', emailaddress FROM emails
), children (source_table, project, emailaddress, regbody) AS (
    SELECT 'projectemails', project, emailaddress, NULL FROM projectemails
    UNION ALL SELECT 'projectbodies', project, NULL, regbody FROM projectbodies
), outcomes AS (
    SELECT source_table,
           CASE WHEN value IS NULL THEN 'null_key'
                WHEN row_number() OVER (PARTITION BY source_table, value) = 1 THEN 'loaded'
                ELSE 'duplicate_key'
           END AS outcome
    FROM parents
    UNION ALL
    SELECT source_table,
           CASE WHEN project NOTNULL AND NOT EXISTS (FROM projects p WHERE p.project = c.project)
                THEN 'unknown_project'
                WHEN emailaddress NOTNULL
                     AND NOT EXISTS (FROM emails p WHERE p.emailaddress = c.emailaddress)
                THEN 'unknown_email'
                WHEN regbody NOTNULL AND NOT EXISTS (FROM regbodies p WHERE p.regbody = c.regbody)
                THEN 'unknown_regbody'
                ELSE 'loaded'
           END
    FROM children c
)
SELECT source_table, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
