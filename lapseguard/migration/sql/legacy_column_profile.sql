WITH legacy_columns (table_name, column_name) AS (
    VALUES ('projects', 'project'), ('regbodies', 'regbody'), ('emails', 'emailaddress')
    UNION ALL SELECT 'projectemails', unnest(['project', 'emailaddress'])
    UNION ALL SELECT 'projectbodies', unnest(['project', 'regbody', 'submissiondate', 'expirydate',
                                              'expirystatus', 'needsattentionsent', 'criticalsent'])
), cells (table_name, column_name, value, number) AS (
    SELECT 'projects', 'project', project, 0 FROM projects
    UNION ALL SELECT 'regbodies', 'regbody', regbody, 0 FROM regbodies
    UNION ALL SELECT 'emails', 'emailaddress', emailaddress, 0 FROM emails
    UNION ALL
    SELECT 'projectemails', unnest(['project', 'emailaddress']), unnest([project, emailaddress]), 0
    FROM projectemails
    UNION ALL
    SELECT 'projectbodies',
           unnest(['project', 'regbody', 'submissiondate', 'expirydate', 'expirystatus']),
           unnest([project, regbody, submissiondate::VARCHAR, expirydate::VARCHAR, expirystatus]), 0
    FROM projectbodies
    UNION ALL
    SELECT 'projectbodies', unnest(['needsattentionsent', 'criticalsent']),
           unnest([needsattentionsent, criticalsent])::VARCHAR,
           unnest([coalesce(needsattentionsent, 0), coalesce(criticalsent, 0)])
    FROM projectbodies
)
SELECT table_name, column_name, count(number) AS row_count,
       count(number) - count(value) AS null_rows, count(DISTINCT value) AS distinct_values,
       first(value ORDER BY number, value) FILTER (value IS NOT NULL) AS min_value,
       last(value ORDER BY number, value) FILTER (value IS NOT NULL) AS max_value,
       max(length(value))::INTEGER AS max_length
FROM legacy_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
