WITH first_tier AS (
    SELECT *, EXISTS (FROM projectemails c WHERE c.project = s.project) AS has_contact
    FROM irb_submissions s
    WHERE expirystatus = 'OK' AND needsattentionsent = 0 AND expiry_date - DATE '2025-01-01' <= 61
), first_advanced AS (
    SELECT submission_id AS id FROM first_tier WHERE EXISTS (FROM first_tier WHERE has_contact)
), after_first AS (
    SELECT s.* REPLACE (if(a.id IS NULL, expirystatus, 'Needs Attention') AS expirystatus,
                        if(a.id IS NULL, needsattentionsent, 1) AS needsattentionsent)
    FROM irb_submissions s LEFT JOIN first_advanced a ON a.id = s.submission_id
), second_tier AS (
    SELECT *, EXISTS (FROM projectemails c WHERE c.project = s.project) AS has_contact
    FROM after_first s
    WHERE expirystatus = 'Needs Attention' AND criticalsent = 0
      AND expiry_date - DATE '2025-01-01' <= 31
), second_advanced AS (
    SELECT submission_id AS id FROM second_tier WHERE EXISTS (FROM second_tier WHERE has_contact)
)
SELECT submission_id, if(a.id IS NULL, expirystatus, 'Critical') AS expirystatus,
       needsattentionsent, if(a.id IS NULL, criticalsent, 1) AS criticalsent
FROM after_first s LEFT JOIN second_advanced a ON a.id = s.submission_id
