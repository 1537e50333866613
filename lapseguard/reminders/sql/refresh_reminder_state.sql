WITH stored AS (
    SELECT 'submission' AS item, submission_id AS row_id, expiry_date, expirystatus,
           needsattentionsent AS first_sent, criticalsent AS second_sent
    FROM irb_submissions
    UNION ALL
    SELECT unnest(['APL', 'GCP', 'HSP']), investigator_id,
           unnest([apl_expiry_date, gcp_expiry_date, hsp_expiry_date]), NULL,
           unnest([apl_60_day_sent, gcp_60_day_sent, hsp_60_day_sent]),
           unnest([apl_30_day_sent, gcp_30_day_sent, hsp_30_day_sent])
    FROM investigators
), exported AS (
    SELECT 'submission' AS item, submission_id AS row_id, expiry_date, expirystatus,
           needsattentionsent AS first_sent, criticalsent AS second_sent
    FROM irb_submissions_later
    UNION ALL
    SELECT unnest(['APL', 'GCP', 'HSP']), investigator_id,
           unnest([apl_expiry_date, gcp_expiry_date, hsp_expiry_date]), NULL,
           unnest([apl_60_day_sent, gcp_60_day_sent, hsp_60_day_sent]),
           unnest([apl_30_day_sent, gcp_30_day_sent, hsp_30_day_sent])
    FROM investigators_later
)
SELECT item, row_id,
       CASE WHEN s.row_id IS NULL THEN 'new'
            WHEN s.expiry_date IS DISTINCT FROM l.expiry_date THEN 'redated'
            ELSE 'kept' END AS origin,
       l.expiry_date,
       if(origin = 'kept' AND
          (l.expirystatus = 'OK' AND s.expirystatus IN ('Needs Attention', 'Critical')
           OR l.expirystatus = 'Needs Attention' AND s.expirystatus = 'Critical'),
          s.expirystatus, l.expirystatus) AS expirystatus,
       if(origin = 'kept' AND s.first_sent = 1 AND coalesce(l.first_sent, 0) = 0, 1, l.first_sent)
           AS first_sent,
       if(origin = 'kept' AND s.second_sent = 1 AND coalesce(l.second_sent, 0) = 0, 1, l.second_sent)
           AS second_sent
FROM exported l LEFT JOIN stored s USING (item, row_id)
