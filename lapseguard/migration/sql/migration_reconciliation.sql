WITH legacy AS (
    SELECT project, regbody, count(*) AS n, max(expirydate) AS latest
    FROM projectbodies GROUP BY ALL
), live AS (
    SELECT project, regbody, count(*) AS n, max(expiry_date) AS latest
    FROM irb_submissions GROUP BY ALL
)
SELECT coalesce(l.project, c.project) AS project, coalesce(l.regbody, c.regbody) AS regbody,
       coalesce(l.n, 0) AS legacy_rows, coalesce(c.n, 0) AS current_rows,
       l.latest AS legacy_expiry, c.latest AS current_expiry,
       CASE WHEN c.n IS NULL THEN 'legacy_only'
            WHEN l.n IS NULL THEN 'current_only'
            WHEN l.latest > coalesce(c.latest, DATE '-infinity') THEN 'legacy_later'
            WHEN c.latest > coalesce(l.latest, DATE '-infinity') THEN 'current_later'
            ELSE 'same'
       END AS verdict
FROM legacy l
FULL JOIN live c ON l.project IS NOT DISTINCT FROM c.project
                AND l.regbody IS NOT DISTINCT FROM c.regbody
