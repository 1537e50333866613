WITH parent_keys (table_name, value) AS (
    SELECT 'projects', project FROM projects
    UNION ALL SELECT 'regbodies', regbody FROM regbodies
    UNION ALL SELECT 'emails', emailaddress FROM emails
)
SELECT table_name, lower(rtrim(value, ' ')) AS folded_key, count(DISTINCT value) AS spellings,
       count(*) AS row_count, min(value) AS first_spelling
FROM parent_keys
GROUP BY ALL
HAVING spellings > 1
