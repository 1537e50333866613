WITH certificates AS (
    SELECT *, 'APL' AS cert, apl_expiry_date AS expiry_date,
           apl_60_day_sent AS first_flag, apl_30_day_sent AS final_flag
    FROM investigators
    UNION ALL SELECT *, 'GCP', gcp_expiry_date, gcp_60_day_sent, gcp_30_day_sent FROM investigators
    UNION ALL SELECT *, 'HSP', hsp_expiry_date, hsp_60_day_sent, hsp_30_day_sent FROM investigators
), items AS (
    SELECT lower(trim(emailaddress, ' ')) AS address, project, regbody, expiry_date,
           NULL AS investigator_id, NULL AS cert
    FROM irb_submissions JOIN projectemails USING (project)
    WHERE expirystatus = 'OK' AND needsattentionsent = 0 AND expiry_date - DATE '2025-01-01' <= 61
       OR expirystatus = 'Needs Attention' AND criticalsent = 0
          AND expiry_date - DATE '2025-01-01' <= 31
    UNION
    SELECT lower(trim(email_address, ' ')), NULL, NULL, expiry_date, investigator_id, cert
    FROM certificates
    WHERE coalesce(first_flag, 0) = 0 AND expiry_date - DATE '2025-01-01' BETWEEN 0 AND 30
       OR coalesce(final_flag, 0) = 0 AND expiry_date - DATE '2025-01-01' BETWEEN 0 AND 7
)
SELECT address, count(project) AS approvals, count(cert) AS certificates,
       min(expiry_date) AS earliest_expiry
FROM items
WHERE address <> ''
GROUP BY address
