WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY project) AS size
    FROM (
        SELECT DISTINCT project, lower(trim(emailaddress, ' ')) AS address
        FROM projectemails
        WHERE project IS NOT NULL AND trim(emailaddress, ' ') <> ''
    )
    QUALIFY size >= 3
)
SELECT a.project AS project_a, b.project AS project_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.address = b.address AND a.project < b.project
GROUP BY a.project, b.project, a.size, b.size
HAVING similarity >= 0.75
