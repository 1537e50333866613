WITH covered AS (
    SELECT s.submission_id, s.expirystatus, s.needsattentionsent, s.criticalsent,
           bool_or(o.rule = 'needs_attention') AS first_told,
           bool_or(o.rule = 'critical') AS second_told
    FROM irb_submissions s
    JOIN outbox o ON o.project = s.project AND o.regbody IS NOT DISTINCT FROM s.regbody
                 AND o.expiry_date = s.expiry_date
    WHERE o.kind = 'notice' AND o.message_id IN (SELECT message_id FROM receipts WHERE ok)
    GROUP BY ALL
), moves AS (
    SELECT *, (first_told AND expirystatus = 'OK' AND needsattentionsent = 0) IS TRUE AS first_move,
           (second_told AND (first_move OR expirystatus = 'Needs Attention') AND criticalsent = 0)
               IS TRUE AS second_move
    FROM covered
)
SELECT submission_id, if(second_move, 'Critical', 'Needs Attention') AS expirystatus,
       if(first_move, 1, needsattentionsent) AS needsattentionsent,
       if(second_move, 1, criticalsent) AS criticalsent
FROM moves
WHERE first_move OR second_move
