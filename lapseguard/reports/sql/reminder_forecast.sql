WITH certificates AS (
    SELECT *, 'APL' AS cert, apl_expiry_date AS expiry_date,
           apl_60_day_sent AS first_flag, apl_30_day_sent AS final_flag
    FROM investigators
    UNION ALL SELECT *, 'GCP', gcp_expiry_date, gcp_60_day_sent, gcp_30_day_sent FROM investigators
    UNION ALL SELECT *, 'HSP', hsp_expiry_date, hsp_60_day_sent, hsp_30_day_sent FROM investigators
), running AS (
    FROM certificates WHERE expiry_date >= DATE '2025-01-01' AND trim(email_address, ' ') <> ''
), items (rule, due_from) AS (
    SELECT 'needs_attention', expiry_date - 61 FROM irb_submissions
    WHERE expirystatus = 'OK' AND needsattentionsent = 0
    UNION ALL
    SELECT 'critical', expiry_date - 31 FROM irb_submissions
    WHERE criticalsent = 0
      AND (expirystatus = 'Needs Attention' OR expirystatus = 'OK' AND needsattentionsent = 0)
    UNION ALL SELECT 'cert_first', expiry_date - 30 FROM running WHERE coalesce(first_flag, 0) = 0
    UNION ALL SELECT 'cert_final', expiry_date - 7 FROM running WHERE coalesce(final_flag, 0) = 0
), calendar AS (
    SELECT unnest(['needs_attention', 'critical', 'cert_first', 'cert_final']) AS rule,
           DATE '2025-01-01' + n::INTEGER AS run_date
    FROM range(90) days (n)
)
SELECT c.rule, run_date, count(due_from) AS due
FROM calendar c
LEFT JOIN items i ON i.rule = c.rule AND greatest(due_from, DATE '2025-01-01') = run_date
GROUP BY ALL
