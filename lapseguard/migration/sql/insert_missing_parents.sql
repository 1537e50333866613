WITH missing (parent_table, key_value) AS (
    SELECT 'projects', project FROM projectbodies ANTI JOIN projects USING (project)
    UNION ALL SELECT 'projects', project FROM projectemails ANTI JOIN projects USING (project)
    UNION ALL SELECT 'regbodies', regbody FROM projectbodies ANTI JOIN regbodies USING (regbody)
    UNION ALL SELECT 'emails', emailaddress FROM projectemails ANTI JOIN emails USING (emailaddress)
)
SELECT parent_table, key_value, count(*) AS child_rows,
       if(parent_table = 'projects', 'Does not Exist', NULL) AS binder_status
FROM missing
WHERE key_value IS NOT NULL
GROUP BY parent_table, key_value
