SELECT address, count(*) AS entries
FROM (SELECT lower(trim(unnest(recipients), ' ')) AS address FROM outbox WHERE kind = 'notice')
WHERE address <> ''
GROUP BY address
