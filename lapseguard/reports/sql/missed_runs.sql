WITH calendar AS (
    SELECT unnest(generate_series(min(as_of), max(as_of), INTERVAL 1 DAY))::DATE AS as_of
    FROM outbox
), missed AS (
    SELECT unnest(['needs_attention', 'critical', 'cert_first', 'cert_final']) AS rule, as_of
    FROM calendar
    EXCEPT SELECT rule, as_of FROM outbox
)
SELECT rule, min(as_of) AS first_day, max(as_of) AS last_day, count(*)::INTEGER AS days
FROM (
    SELECT *, as_of - (row_number() OVER (PARTITION BY rule ORDER BY as_of))::INTEGER AS stretch
    FROM missed
)
GROUP BY rule, stretch
