SELECT 'needs_attention' AS rule, count(*) = 0 AS is_empty
FROM irb_submissions JOIN projectemails USING (project)
WHERE expirystatus = 'OK' AND needsattentionsent = 0 AND expiry_date - DATE '2025-01-01' <= 61
UNION ALL
SELECT 'critical', count(*) = 0
FROM irb_submissions JOIN projectemails USING (project)
WHERE expirystatus = 'Needs Attention' AND criticalsent = 0
  AND expiry_date - DATE '2025-01-01' <= 31
