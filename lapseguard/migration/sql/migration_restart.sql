WITH sizes (table_name, n) AS (
    SELECT 'projects', count(*) FROM projects
    UNION ALL SELECT 'regbodies', count(*) FROM regbodies
    UNION ALL SELECT 'emails', count(*) FROM emails
    UNION ALL SELECT 'projectemails', count(*) FROM projectemails
    UNION ALL SELECT 'irb_submissions', count(*) FROM projectbodies
)
SELECT unnest(['stopped', 'restarted', 'repeated']) AS phase, table_name,
       unnest([0, n, n]) AS visible_rows
FROM sizes
