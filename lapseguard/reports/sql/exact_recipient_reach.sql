SELECT rule, month_start, count(DISTINCT address) AS addresses, count(*) AS entries
FROM (
    SELECT rule, date_trunc('month', as_of)::DATE AS month_start,
           lower(trim(unnest(recipients), ' ')) AS address
    FROM outbox
    WHERE kind = 'notice'
)
WHERE address <> ''
GROUP BY ROLLUP (rule, month_start)
