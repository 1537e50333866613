WITH certificates AS (
    SELECT *, 'APL' AS cert, apl_expiry_date AS expiry_date,
           apl_60_day_sent AS first_flag, apl_30_day_sent AS final_flag
    FROM investigators
    UNION ALL SELECT *, 'GCP', gcp_expiry_date, gcp_60_day_sent, gcp_30_day_sent FROM investigators
    UNION ALL SELECT *, 'HSP', hsp_expiry_date, hsp_60_day_sent, hsp_30_day_sent FROM investigators
), due AS (
    SELECT 'cert_first' AS rule, * FROM certificates
    WHERE coalesce(first_flag, 0) = 0 AND expiry_date - DATE '2025-01-01' BETWEEN 0 AND 30
    UNION ALL
    SELECT 'cert_final', * FROM certificates
    WHERE coalesce(final_flag, 0) = 0 AND expiry_date - DATE '2025-01-01' BETWEEN 0 AND 7
)
SELECT rule, investigator_id, cert, expiry_date,
       email_address || ', admin@example.org' AS recipients
FROM due
WHERE trim(email_address, ' ') <> ''
