SELECT project, regbody, expiry_date,
       concat_ws(', ', string_agg(DISTINCT emailaddress, ', ' ORDER BY emailaddress),
                 'admin@example.org') AS recipients
FROM irb_submissions JOIN projectemails USING (project)
WHERE expirystatus = 'OK' AND needsattentionsent = 0 AND expiry_date - DATE '2025-01-01' <= 61
GROUP BY ALL
