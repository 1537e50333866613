WITH periods AS (
    FROM irb_submissions
    WHERE project IS NOT NULL AND regbody IS NOT NULL AND approval_date <= expiry_date
), calendar AS (
    SELECT regbody, DATE '2024-01-01' + unnest(range(366))::INTEGER AS on_date
    FROM (SELECT DISTINCT regbody FROM periods)
)
SELECT c.regbody, on_date, count(DISTINCT project) AS active_projects
FROM calendar c
LEFT JOIN periods p ON p.regbody = c.regbody AND on_date BETWEEN approval_date AND expiry_date
GROUP BY ALL
