WITH known_projects AS (
    SELECT project, count(*) AS n FROM projects WHERE project NOTNULL GROUP BY ALL
), known_boards AS (
    SELECT regbody, count(*) AS n FROM regbodies WHERE regbody NOTNULL GROUP BY ALL
), known_emails AS (
    SELECT emailaddress, count(*) AS n FROM emails WHERE emailaddress NOTNULL GROUP BY ALL
), problems (table_name) AS (
    SELECT 'projects' FROM known_projects WHERE n > 1
    UNION ALL SELECT 'regbodies' FROM known_boards WHERE n > 1
    UNION ALL SELECT 'emails' FROM known_emails WHERE n > 1
    UNION ALL SELECT 'projectemails'
    FROM projectemails ANTI JOIN known_projects USING (project) WHERE project NOTNULL
    UNION ALL SELECT 'projectemails'
    FROM projectemails ANTI JOIN known_emails USING (emailaddress) WHERE emailaddress NOTNULL
    UNION ALL SELECT 'irb_submissions'
    FROM projectbodies ANTI JOIN known_projects USING (project) WHERE project NOTNULL
    UNION ALL SELECT 'irb_submissions'
    FROM projectbodies ANTI JOIN known_boards USING (regbody) WHERE regbody NOTNULL
), sizes (table_name, action, row_count) AS (
    SELECT 'projects', 'reload', count(*) FROM projects
    UNION ALL SELECT 'regbodies', 'reload', count(*) FROM regbodies
    UNION ALL SELECT 'emails', 'reload', count(*) FROM emails
    UNION ALL SELECT 'projectemails', 'reload', count(*) FROM projectemails
    UNION ALL SELECT 'irb_submissions', 'reload', count(*) FROM projectbodies
    UNION ALL SELECT unnest(['investigators', 'mta_tracking', 'sample_tracking']), 'empty', 0
    UNION ALL SELECT 'outbox', 'keep', count(*) FROM outbox
)
SELECT *, (SELECT count(*) FROM problems p WHERE p.table_name = s.table_name) AS violations,
       NOT EXISTS (FROM problems) AS published
FROM sizes s
