WITH dated AS (
    SELECT *, trim(email_address, ' ') <> '' AS reachable,
           apl_expiry_date - DATE '2025-01-01' AS apl_days,
           gcp_expiry_date - DATE '2025-01-01' AS gcp_days,
           hsp_expiry_date - DATE '2025-01-01' AS hsp_days
    FROM investigators
)
SELECT investigator_id,
       if(reachable AND coalesce(apl_60_day_sent, 0) = 0 AND apl_days BETWEEN 0 AND 30,
          1, apl_60_day_sent) AS apl_60_day_sent,
       if(reachable AND coalesce(gcp_60_day_sent, 0) = 0 AND gcp_days BETWEEN 0 AND 30,
          1, gcp_60_day_sent) AS gcp_60_day_sent,
       if(reachable AND coalesce(hsp_60_day_sent, 0) = 0 AND hsp_days BETWEEN 0 AND 30,
          1, hsp_60_day_sent) AS hsp_60_day_sent,
       if(reachable AND coalesce(apl_30_day_sent, 0) = 0 AND apl_days BETWEEN 0 AND 7,
          1, apl_30_day_sent) AS apl_30_day_sent,
       if(reachable AND coalesce(gcp_30_day_sent, 0) = 0 AND gcp_days BETWEEN 0 AND 7,
          1, gcp_30_day_sent) AS gcp_30_day_sent,
       if(reachable AND coalesce(hsp_30_day_sent, 0) = 0 AND hsp_days BETWEEN 0 AND 7,
          1, hsp_30_day_sent) AS hsp_30_day_sent
FROM dated
