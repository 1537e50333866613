WITH parent_keys (table_name, key_1, key_2) AS (
    SELECT 'projects', project, NULL FROM projects
    UNION ALL SELECT 'regbodies', regbody, NULL FROM regbodies
    UNION ALL SELECT 'emails', emailaddress, NULL FROM emails
    UNION ALL
    SELECT 'mta_tracking', project, mta_institution FROM mta_tracking WHERE mta_institution NOTNULL
)
SELECT table_name, key_1, key_2, count(*) AS copies
FROM parent_keys
WHERE key_1 IS NOT NULL
GROUP BY ALL
HAVING copies > 1
