-- Compares every pair. levenshtein counts bytes, so it only narrows them down; one edit of a code
-- point means that all but one position is covered by a common beginning and a common end.
WITH orphans AS (
    SELECT project AS orphan, lower(trim(project, ' ')) AS a
    FROM (SELECT project FROM projectbodies UNION SELECT project FROM projectemails)
    ANTI JOIN projects USING (project)
    WHERE project IS NOT NULL
), pairs AS (
    SELECT *, greatest(length(a), length(b)) AS longer
    FROM orphans
    JOIN (SELECT DISTINCT project, lower(trim(project, ' ')) AS b FROM projects)
      ON length(b) BETWEEN length(a) - 1 AND length(a) + 1
    WHERE levenshtein(a, b) <= 4
), near AS (
    SELECT orphan, project, (a <> b)::INTEGER AS distance
    FROM pairs
    WHERE a = b OR list_bool_or([
        left(a, i) = left(b, i) AND right(a, longer - i - 1) = right(b, longer - i - 1)
        FOR i IN range(longer)
    ])
)
SELECT orphan, first(project ORDER BY distance, project) AS suggestion, min(distance) AS edits,
       count(project) AS candidates
FROM orphans LEFT JOIN near USING (orphan)
GROUP BY orphan
