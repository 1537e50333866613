WITH certificates AS (
    SELECT *, 'APL' AS cert, apl_expiry_date AS expiry_date, apl_60_day_sent AS sent
    FROM investigators
    UNION ALL SELECT *, 'GCP', gcp_expiry_date, gcp_60_day_sent FROM investigators
    UNION ALL SELECT *, 'HSP', hsp_expiry_date, hsp_60_day_sent FROM investigators
), due AS (
    FROM certificates
    WHERE trim(email_address, ' ') <> '' AND coalesce(sent, 0) = 0
      AND expiry_date - DATE '2025-01-01' BETWEEN 0 AND 30
)
SELECT 'notice' AS kind, investigator_id, cert, expiry_date,
       email_address || ', admin@example.org' AS recipients,
       'Time to renew your ' || cert || ' certificate' AS subject,
       concat('Holder: ', name, E'\nCertificate: ', cert, E'\nValid until: ', expiry_date, E'\n\n',
              E'Book the renewal now and hand the new certificate in at the research office.\n')
           AS body
FROM due
UNION ALL
SELECT 'heartbeat', NULL, NULL, NULL, 'monitor@example.org', 'Quiet day for cert_first',
       E'Rule cert_first ran for 2025-01-01, and no notice went out.\n'
WHERE NOT EXISTS (FROM due)
