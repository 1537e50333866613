WITH lines AS (
    SELECT *, max(line_no) FILTER (line LIKE 'STARTED at %')
                  OVER (PARTITION BY log_file ORDER BY line_no) AS start_line,
           if(line LIKE '%, rule: %', line[strpos(line, ', rule: ') + 8:], '') AS after_label
    FROM (SELECT DISTINCT * FROM log_lines)
)
SELECT log_file, start_line,
       max(split_part(after_label, ', horizon: ', 1))
           FILTER (line_no = start_line AND after_label LIKE '%, horizon: %') AS rule,
       count(*) FILTER (line LIKE 'SENT at %') AS sent,
       count(*) FILTER (line LIKE 'FAILED at %') AS failed,
       count(*) FILTER (line LIKE 'FLAGGED, %') AS flagged,
       CASE WHEN bool_or(line LIKE 'ABORTED at %') THEN 'aborted'
            WHEN failed > 0 THEN if(sent = 0, 'all_failed', 'partial')
            WHEN sent > 0 THEN 'sent'
            WHEN bool_or(line LIKE 'IDLE at %') THEN 'idle'
            ELSE 'incomplete'
       END AS outcome
FROM lines
WHERE start_line IS NOT NULL
GROUP BY log_file, start_line
