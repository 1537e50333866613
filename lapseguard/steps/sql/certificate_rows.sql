WITH certificates AS (
    SELECT *, 'APL' AS cert, apl_expiry_date AS expiry_date, apl_30_day_sent AS sent
    FROM investigators
    UNION ALL SELECT *, 'GCP', gcp_expiry_date, gcp_30_day_sent FROM investigators
    UNION ALL SELECT *, 'HSP', hsp_expiry_date, hsp_30_day_sent FROM investigators
)
SELECT investigator_id, email_address, cert, expiry_date,
       lower(cert) || '_30_day_sent' AS flag_column, sent
FROM certificates
