WITH certificates AS (
    SELECT *, 'APL' AS cert, apl_expiry_date AS expiry_date, apl_60_day_sent AS sent
    FROM investigators
    UNION ALL SELECT *, 'GCP', gcp_expiry_date, gcp_60_day_sent FROM investigators
    UNION ALL SELECT *, 'HSP', hsp_expiry_date, hsp_60_day_sent FROM investigators
)
SELECT investigator_id, cert, expiry_date, DATE '2024-12-31' AS as_of,
       email_address || ', admin@example.org' AS recipients,
       sha256(format('["notice","1","cert_first","2024-12-31","{}","{}","{}"]',
                     investigator_id, cert, expiry_date)) AS message_id
FROM certificates c
WHERE trim(email_address, ' ') <> '' AND coalesce(sent, 0) = 0
  AND expiry_date - DATE '2024-12-31' BETWEEN 0 AND 30
  AND NOT EXISTS (
      FROM outbox o
      WHERE o.kind = 'notice' AND o.rule = 'cert_first' AND o.as_of = DATE '2024-12-31'
        AND o.investigator_id = c.investigator_id AND o.cert = c.cert
        AND o.expiry_date = c.expiry_date
  )
