WITH certificates AS (
    SELECT *, 'APL' AS cert, apl_expiry_date AS expiry_date,
           apl_60_day_sent AS first_flag, apl_30_day_sent AS final_flag
    FROM investigators
    UNION ALL SELECT *, 'GCP', gcp_expiry_date, gcp_60_day_sent, gcp_30_day_sent FROM investigators
    UNION ALL SELECT *, 'HSP', hsp_expiry_date, hsp_60_day_sent, hsp_30_day_sent FROM investigators
)
SELECT investigator_id, cert, expiry_date, (expiry_date - DATE '2025-01-01')::INTEGER AS days_left,
       if(days_left < 0, 'expired_unreminded', 'no_address') AS reason
FROM certificates
WHERE coalesce(first_flag, 0) = 0 AND coalesce(final_flag, 0) = 0
  AND (days_left < 0 OR days_left <= 30 AND coalesce(trim(email_address, ' '), '') = '')
