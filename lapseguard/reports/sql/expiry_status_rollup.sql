SELECT ['board_band', 'board', 'band', 'total'][grouping(regbody, band) + 1] AS level,
       regbody, band,
       count(*) AS submissions, count(DISTINCT project) AS projects,
       count(*) FILTER (expirystatus IN ('Needs Attention', 'Critical')) AS escalated
FROM (
    SELECT *, expiry_date - DATE '2025-01-01' AS days_left,
           CASE WHEN days_left < 0 THEN 'overdue' WHEN days_left <= 31 THEN 'critical'
                WHEN days_left <= 61 THEN 'attention' WHEN days_left > 61 THEN 'later'
                ELSE 'undated'
           END AS band
    FROM irb_submissions
)
GROUP BY CUBE (regbody, band)
