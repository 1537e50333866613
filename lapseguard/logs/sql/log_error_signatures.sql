WITH lines AS (
    SELECT *, count(*) FILTER (line NOT LIKE '  %')
                  OVER (PARTITION BY log_file ORDER BY line_no) AS entry
    FROM (SELECT DISTINCT * FROM log_lines)
), failures AS (
    SELECT log_file, count(*) OVER (PARTITION BY log_file, entry) - 1 AS trace,
           if(line LIKE '%, error: %', line[strpos(line, ', error: ') + 9:], NULL) AS error
    FROM lines
    QUALIFY line LIKE 'FAILED at %' OR line LIKE 'ABORTED at %'
)
SELECT regexp_replace(regexp_replace(error, '<[^>]*>', '<>', 'g'), '\d+', '#', 'g') AS signature,
       count(*) AS failures, count(DISTINCT log_file) AS files, max(trace) AS longest_trace
FROM failures
GROUP BY ALL
