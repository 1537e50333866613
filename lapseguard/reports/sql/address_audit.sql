WITH addresses (source_table, address) AS (
    SELECT 'projectemails', emailaddress FROM projectemails
    UNION ALL SELECT 'investigators', email_address FROM investigators
), judged AS (
    SELECT *, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+' AS form,
           CASE WHEN address IS NULL THEN 'missing'
                WHEN trim(address, ' ') = '' THEN 'blank'
                WHEN NOT regexp_full_match(trim(address, ' '), form) THEN 'malformed'
                WHEN address <> trim(address, ' ') THEN 'padded'
           END AS problem
    FROM addresses
)
SELECT source_table, address, problem, count(*) AS row_count
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
