WITH old_cells AS (
    FROM (SELECT submission_id AS id, COLUMNS(*)::VARCHAR FROM irb_submissions)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE id)))
), new_cells AS (
    FROM (SELECT submission_id AS id, COLUMNS(*)::VARCHAR FROM irb_submissions_later)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE id)))
), changes AS (
    SELECT id AS submission_id, true AS in_both,
           string_agg(name, ',' ORDER BY name) FILTER (o.value IS DISTINCT FROM n.value) AS changed
    FROM old_cells o JOIN new_cells n USING (id, name)
    GROUP BY id
)
SELECT submission_id, DATE '2025-01-01' AS valid_from,
       if(in_both AND changed IS NULL, NULL, DATE '2025-01-08') AS valid_to,
       CASE WHEN in_both IS NULL THEN 'removed' WHEN changed <> '' THEN 'changed' END AS ended_by,
       NULL::VARCHAR AS changed_columns, expiry_date, expirystatus
FROM irb_submissions LEFT JOIN changes USING (submission_id)
UNION ALL
SELECT submission_id, DATE '2025-01-08', NULL, NULL, changed, expiry_date, expirystatus
FROM irb_submissions_later LEFT JOIN changes USING (submission_id)
WHERE in_both IS NULL OR changed IS NOT NULL
