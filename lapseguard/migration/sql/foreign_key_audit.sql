WITH declared (child_table, parent_table) AS (
    VALUES ('irb_submissions', 'projects'), ('projectemails', 'projects'),
           ('mta_tracking', 'projects'), ('irb_submissions', 'regbodies'),
           ('mta_tracking', 'regbodies'), ('projectemails', 'emails'),
           ('sample_tracking', 'mta_tracking')
), children (child_table, parent_table, value) AS (
    SELECT 'irb_submissions', 'projects', [project] FROM irb_submissions
    UNION ALL SELECT 'projectemails', 'projects', [project] FROM projectemails
    UNION ALL SELECT 'mta_tracking', 'projects', [project] FROM mta_tracking
    UNION ALL SELECT 'irb_submissions', 'regbodies', [regbody] FROM irb_submissions
    UNION ALL SELECT 'mta_tracking', 'regbodies', [regbody] FROM mta_tracking
    UNION ALL SELECT 'projectemails', 'emails', [emailaddress] FROM projectemails
    UNION ALL
    SELECT 'sample_tracking', 'mta_tracking', [project, mta_institution] FROM sample_tracking
), parents (parent_table, value) AS (
    SELECT 'projects', [project] FROM projects
    UNION SELECT 'regbodies', [regbody] FROM regbodies
    UNION SELECT 'emails', [emailaddress] FROM emails
    UNION SELECT 'mta_tracking', [project, mta_institution] FROM mta_tracking
), checked AS (
    SELECT c.*, p.value IS NULL AS is_orphan
    FROM children c LEFT JOIN parents p ON p.parent_table = c.parent_table AND p.value = c.value
    WHERE list_count(c.value) = len(c.value)
)
SELECT child_table, parent_table, count(value) AS checked_rows,
       count(*) FILTER (is_orphan) AS orphan_rows,
       count(DISTINCT value) FILTER (is_orphan) AS orphan_keys
FROM declared LEFT JOIN checked USING (child_table, parent_table)
GROUP BY ALL
