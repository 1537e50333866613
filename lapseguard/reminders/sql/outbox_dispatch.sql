SELECT message_id, as_of, rule, row_number() OVER (
    PARTITION BY as_of, rule
    ORDER BY CASE cert WHEN 'APL' THEN 1 WHEN 'GCP' THEN 2 WHEN 'HSP' THEN 3 ELSE 4 END,
             expiry_date NULLS FIRST, investigator_id NULLS FIRST, message_id) AS send_position
FROM outbox WHERE rule IN ('cert_first', 'cert_final')
UNION ALL
SELECT message_id, as_of, rule, row_number() OVER (
    PARTITION BY as_of, rule
    ORDER BY expiry_date NULLS FIRST, project NULLS FIRST, regbody NULLS FIRST, message_id)
FROM outbox WHERE rule NOT IN ('cert_first', 'cert_final')
