-- A lapse begins on an uncovered day after an expiry and lasts until the next approval.
WITH periods AS (
    SELECT DISTINCT project, regbody, approval_date, expiry_date
    FROM irb_submissions
    WHERE approval_date <= expiry_date
)
SELECT project, regbody, ended.expiry_date + 1 AS first_day,
       min(later.approval_date) - 1 AS last_day,
       (min(later.approval_date) - ended.expiry_date - 1)::INTEGER AS days
FROM periods ended JOIN periods later USING (project, regbody)
WHERE later.expiry_date > ended.expiry_date
GROUP BY project, regbody, ended.expiry_date
HAVING days > 0
