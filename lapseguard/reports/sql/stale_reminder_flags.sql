WITH flags (row_id, rule, flag_column, expiry_date, flag, horizon) AS (
    SELECT submission_id, unnest(['needs_attention', 'critical']),
           unnest(['needsattentionsent', 'criticalsent']), expiry_date,
           unnest([needsattentionsent, criticalsent]), unnest([61, 31])
    FROM irb_submissions
    UNION ALL
    SELECT investigator_id, 'cert_first', unnest(['apl', 'gcp', 'hsp']) || '_60_day_sent',
           unnest([apl_expiry_date, gcp_expiry_date, hsp_expiry_date]),
           unnest([apl_60_day_sent, gcp_60_day_sent, hsp_60_day_sent]), 30
    FROM investigators
    UNION ALL
    SELECT investigator_id, 'cert_final', unnest(['apl', 'gcp', 'hsp']) || '_30_day_sent',
           unnest([apl_expiry_date, gcp_expiry_date, hsp_expiry_date]),
           unnest([apl_30_day_sent, gcp_30_day_sent, hsp_30_day_sent]), 7
    FROM investigators
)
SELECT row_id, rule, flag_column, expiry_date, expiry_date - horizon AS due_on
FROM flags
WHERE flag <> 0 AND due_on > DATE '2025-01-01'
