WITH certificates AS (
    SELECT *, 'APL' AS cert, apl_expiry_date AS expiry_date, apl_60_day_sent AS sent
    FROM investigators
    UNION ALL SELECT *, 'GCP', gcp_expiry_date, gcp_60_day_sent FROM investigators
    UNION ALL SELECT *, 'HSP', hsp_expiry_date, hsp_60_day_sent FROM investigators
)
SELECT row_number() OVER (
           ORDER BY list_position(['APL', 'GCP', 'HSP'], cert), expiry_date, investigator_id
       ) AS send_position,
       cert, investigator_id, expiry_date
FROM certificates
WHERE trim(email_address, ' ') <> '' AND coalesce(sent, 0) = 0
  AND expiry_date - DATE '2025-01-01' BETWEEN 0 AND 30
