SELECT project, regbody,
       CASE WHEN project NOTNULL AND NOT EXISTS (FROM projects p WHERE p.project = b.project)
            THEN 'unknown_project'
            WHEN regbody NOTNULL AND NOT EXISTS (FROM regbodies r WHERE r.regbody = b.regbody)
            THEN 'unknown_regbody'
            WHEN EXISTS (FROM irb_submissions s
                         WHERE s.project = b.project AND s.regbody = b.regbody)
            THEN 'present'
            ELSE 'inserted'
       END AS outcome,
       row_count
FROM (SELECT project, regbody, count(*) AS row_count FROM projectbodies GROUP BY ALL) b
