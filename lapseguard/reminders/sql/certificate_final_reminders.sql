WITH certificates AS (
    SELECT *, 'APL' AS cert, apl_expiry_date AS expiry_date, apl_30_day_sent AS sent
    FROM investigators
    UNION ALL SELECT *, 'GCP', gcp_expiry_date, gcp_30_day_sent FROM investigators
    UNION ALL SELECT *, 'HSP', hsp_expiry_date, hsp_30_day_sent FROM investigators
), due AS (
    FROM certificates
    WHERE trim(email_address, ' ') <> '' AND coalesce(sent, 0) = 0
      AND expiry_date - DATE '2025-01-01' BETWEEN 0 AND 7
)
SELECT 'notice' AS kind, investigator_id, cert, expiry_date,
       email_address || ', admin@example.org' AS recipients,
       'Last days to renew your ' || cert || ' certificate' AS subject,
       concat('Holder: ', name, E'\nCertificate: ', cert, E'\nValid until: ', expiry_date, E'\n\n',
              E'No further reminder will follow. Hand the new certificate in by that date.\n')
           AS body
FROM due
UNION ALL
SELECT 'heartbeat', NULL, NULL, NULL, 'monitor@example.org', 'Quiet day for cert_final',
       E'Rule cert_final ran for 2025-01-01, and no notice went out.\n'
WHERE NOT EXISTS (FROM due)
