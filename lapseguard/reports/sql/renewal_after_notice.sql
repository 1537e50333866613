SELECT o.message_id, o.rule, s.submission_id,
       (s.submission_date - o.as_of)::INTEGER AS days_to_renewal,
       (s.submission_date <= o.expiry_date) IS TRUE AS in_time
FROM outbox o
LEFT JOIN (FROM irb_submissions WHERE submission_type = 'Renewal') s
       ON s.project = o.project AND s.regbody = o.regbody AND s.submission_date >= o.as_of
WHERE o.kind = 'notice' AND o.rule IN ('needs_attention', 'critical')
QUALIFY row_number() OVER (PARTITION BY o.message_id ORDER BY submission_date, submission_id) = 1
