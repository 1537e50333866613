WITH certificates AS (
    SELECT *, 'APL' AS cert, apl_expiry_date AS expiry_date,
           apl_60_day_sent AS first_flag, apl_30_day_sent AS final_flag
    FROM investigators
    UNION ALL SELECT *, 'GCP', gcp_expiry_date, gcp_60_day_sent, gcp_30_day_sent FROM investigators
    UNION ALL SELECT *, 'HSP', hsp_expiry_date, hsp_60_day_sent, hsp_30_day_sent FROM investigators
), cases AS (
    SELECT rule, horizon, unnest(['APL', 'GCP', 'HSP']) AS cert
    FROM (VALUES ('cert_first', 30), ('cert_final', 7)) rules (rule, horizon)
)
SELECT rule, cert, count(*) FILTER (
           trim(email_address, ' ') <> '' AND expiry_date - DATE '2025-01-01' BETWEEN 0 AND horizon
           AND coalesce(if(rule = 'cert_first', first_flag, final_flag), 0) = 0
       ) AS due
FROM cases LEFT JOIN certificates USING (cert)
GROUP BY rule, cert
