SELECT project, regbody, count(*) AS copies
FROM projectbodies
WHERE project IS NOT NULL AND regbody IS NOT NULL
GROUP BY ALL
HAVING copies > 1
