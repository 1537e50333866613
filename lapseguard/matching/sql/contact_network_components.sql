-- Every project keeps taking the lowest label among its neighbours until none changes.
WITH RECURSIVE members AS (
    SELECT DISTINCT project, lower(trim(emailaddress, ' ')) AS address
    FROM projectemails
    WHERE project IS NOT NULL AND trim(emailaddress, ' ') <> ''
), labels (project, group_id) USING KEY (project) AS (
    SELECT DISTINCT project, project FROM members
    UNION ALL
    SELECT theirs.project, min(changed.group_id)
    FROM labels changed
    JOIN members mine USING (project)
    JOIN members theirs USING (address)
    JOIN recurring.labels present ON present.project = theirs.project
    WHERE changed.group_id < present.group_id
    GROUP BY theirs.project
)
SELECT project, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
