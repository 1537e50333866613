SELECT row_number() OVER (ORDER BY expiry_date, project, regbody NULLS FIRST) AS send_position, *
FROM (
    SELECT DISTINCT project, regbody, expiry_date,
           (expiry_date - DATE '2025-01-01')::INTEGER AS days_left
    FROM irb_submissions
    WHERE expirystatus = 'OK' AND needsattentionsent = 0 AND days_left <= 61
      AND project IN (SELECT project FROM projectemails)
)
