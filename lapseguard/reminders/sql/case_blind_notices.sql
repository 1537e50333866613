WITH notices AS (
    SELECT lower(rtrim(project, ' ')) AS project, lower(rtrim(regbody, ' ')) AS regbody,
           expiry_date, count(*) AS submissions
    FROM irb_submissions
    WHERE lower(rtrim(expirystatus, ' ')) = 'ok' AND needsattentionsent = 0
      AND expiry_date - DATE '2025-01-01' <= 61
    GROUP BY ALL
), contacts AS (
    SELECT DISTINCT lower(rtrim(project, ' ')) AS project,
           nullif(lower(rtrim(emailaddress, ' ')), '') AS address
    FROM projectemails
)
SELECT project, regbody, expiry_date, submissions,
       concat_ws(', ', string_agg(address, ', ' ORDER BY address), 'admin@example.org')
           AS recipients
FROM notices JOIN contacts USING (project)
GROUP BY ALL
