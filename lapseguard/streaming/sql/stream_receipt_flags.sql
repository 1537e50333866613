WITH certificates AS (
    SELECT *, 'APL' AS cert, apl_expiry_date AS expiry_date,
           apl_60_day_sent AS first_flag, apl_30_day_sent AS final_flag
    FROM investigators
    UNION ALL SELECT *, 'GCP', gcp_expiry_date, gcp_60_day_sent, gcp_30_day_sent FROM investigators
    UNION ALL SELECT *, 'HSP', hsp_expiry_date, hsp_60_day_sent, hsp_30_day_sent FROM investigators
)
SELECT investigator_id,
       lower(cert) || if(rule = 'cert_first', '_60_day_sent', '_30_day_sent') AS flag_column,
       min(attempted_at) AS confirmed_at
FROM receipts
JOIN outbox USING (message_id)
JOIN certificates USING (investigator_id, cert, expiry_date)
WHERE ok AND kind = 'notice' AND rule IN ('cert_first', 'cert_final')
  AND coalesce(if(rule = 'cert_first', first_flag, final_flag), 0) = 0
GROUP BY ALL
