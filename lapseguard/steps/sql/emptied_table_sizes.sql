WITH sizes (table_name, n) AS (
    SELECT 'investigators', count(*) FROM investigators
    UNION ALL SELECT 'mta_tracking', count(*) FROM mta_tracking
    UNION ALL SELECT 'sample_tracking', count(*) FROM sample_tracking
)
SELECT table_name, unnest(['before', 'after']) AS phase, unnest([n, 0]) AS row_count FROM sizes
