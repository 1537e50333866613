SELECT submission_id, expirystatus, (expiry_date - DATE '2025-01-01')::INTEGER AS days_left,
       CASE WHEN coalesce(trim(expirystatus, ' '), '') = '' THEN 'missing_status'
            WHEN expirystatus IN ('OK', 'Needs Attention')
            THEN if(guard IS NULL, 'null_flag', if(guard <> 0, 'flag_already_set', NULL))
            WHEN lower(trim(expirystatus, ' ')) IN ('ok', 'needs attention') THEN 'status_spelling'
       END AS reason
FROM (
    SELECT *, if(expirystatus = 'OK', needsattentionsent, criticalsent) AS guard
    FROM irb_submissions
)
WHERE days_left <= 61 AND reason IS NOT NULL
