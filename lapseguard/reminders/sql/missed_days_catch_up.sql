-- Fourteen steps, two a day. Each carries the whole table and marks the rows that it advanced.
WITH RECURSIVE states AS (
    SELECT -1 AS step, project, regbody, expiry_date,
           expirystatus, needsattentionsent, criticalsent,
           EXISTS (FROM projectemails c WHERE c.project = s.project) AS has_contact, false AS moved
    FROM irb_submissions s
    UNION ALL
    SELECT step + 1, project, regbody, expiry_date,
           if(moves, if(is_first, 'Needs Attention', 'Critical'), expirystatus),
           if(moves AND is_first, 1, needsattentionsent),
           if(moves AND NOT is_first, 1, criticalsent),
           has_contact, moves
    FROM (
        SELECT *, due AND bool_or(due AND has_contact) OVER () AS moves
        FROM (
            SELECT *, (step + 1) % 2 = 0 AS is_first,
                   expiry_date - DATE '2025-01-01' - (step + 1) // 2 AS days_left,
                   if(is_first, expirystatus = 'OK' AND needsattentionsent = 0 AND days_left <= 61,
                      expirystatus = 'Needs Attention' AND criticalsent = 0 AND days_left <= 31)
                       IS TRUE AS due
            FROM states
            WHERE step < 13
        )
    )
)
SELECT DATE '2025-01-01' + (n // 2)::INTEGER AS as_of,
       if(n % 2 = 0, 'needs_attention', 'critical') AS rule,
       count(DISTINCT (project, regbody, expiry_date, needsattentionsent)) FILTER (has_contact)
           AS notices,
       count(step) AS advanced
FROM range(14) steps (n) LEFT JOIN (FROM states WHERE moved) ON step = n
GROUP BY n
