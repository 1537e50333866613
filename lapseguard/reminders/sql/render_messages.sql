WITH certificates AS (
    SELECT *, 'APL' AS cert, apl_expiry_date AS expiry_date, apl_60_day_sent AS sent
    FROM investigators
    UNION ALL SELECT *, 'GCP', gcp_expiry_date, gcp_60_day_sent FROM investigators
    UNION ALL SELECT *, 'HSP', hsp_expiry_date, hsp_60_day_sent FROM investigators
)
SELECT investigator_id, cert, concat(cert, ' ends ', expiry_date) AS subject,
       concat('Hello ', name, ', your ', cert, ' certificate ends on ', expiry_date,
              '. Days left: ', expiry_date - DATE '2025-01-01', '. Record ', investigator_id, '.')
           AS body,
       email_address || ', admin@example.org' AS header_to,
       email_address || ';admin@example.org' AS log_to
FROM certificates
WHERE trim(email_address, ' ') <> '' AND coalesce(sent, 0) = 0
  AND expiry_date - DATE '2025-01-01' BETWEEN 0 AND 30
