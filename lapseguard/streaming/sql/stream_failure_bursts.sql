WITH failures AS (
    SELECT *, if(regexp_matches(error, '^\d{3}'), error[:3], 'other') AS error_code
    FROM (SELECT DISTINCT * FROM receipts)
    WHERE NOT ok AND attempted_at IS NOT NULL
), paused AS (
    SELECT *, attempted_at - INTERVAL 10 MINUTE
                  > lag(attempted_at) OVER (PARTITION BY error_code ORDER BY attempted_at) AS opens
    FROM failures
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY error_code ORDER BY attempted_at) AS burst
    FROM paused
)
SELECT error_code, min(attempted_at) AS started_at, max(attempted_at) AS ended_at,
       count(*) AS failures, count(DISTINCT message_id) AS messages
FROM numbered
GROUP BY error_code, burst
HAVING count(*) >= 3
