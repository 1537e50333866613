WITH runs AS (
    SELECT unnest(['needs_attention', 'critical']) AS rule, make_date(year, 1, 1) AS as_of
    FROM range(2018, 2026) years (year)
), submissions AS (
    SELECT *, EXISTS (FROM projectemails c WHERE c.project = s.project) AS has_contact,
           CASE WHEN expirystatus = 'OK' AND needsattentionsent = 0 THEN 'needs_attention'
                WHEN expirystatus = 'Needs Attention' AND criticalsent = 0 THEN 'critical'
           END AS awaited
    FROM irb_submissions s
)
SELECT rule, as_of, count(submission_id) AS eligible,
       count(*) FILTER (has_contact) AS with_contacts,
       if(with_contacts = 0, 'monitor@example.org', NULL) AS heartbeat_to
FROM runs
LEFT JOIN submissions ON awaited = rule AND expiry_date - as_of <= if(rule = 'critical', 31, 61)
GROUP BY rule, as_of
