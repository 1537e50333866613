-- Every record keeps taking the lowest label among its neighbours until none changes.
WITH RECURSIVE people AS (
    SELECT investigator_id AS id, lower(trim(nfc_normalize(name), ' ')) AS name,
           lower(trim(nfc_normalize(email_address), ' ')) AS address,
           [apl_expiry_date, gcp_expiry_date, hsp_expiry_date] AS dates
    FROM investigators
), links AS (
    SELECT a.id AS mine, b.id AS theirs
    FROM people a JOIN people b USING (address)
    WHERE address LIKE '%@%'
      AND address IN (SELECT address FROM people GROUP BY address HAVING count(*) <= 10)
    UNION
    SELECT a.id, b.id
    FROM people a JOIN people b USING (name, dates)
    WHERE name <> '' AND list_count(dates) > 0
), labels (investigator_id, person_id) USING KEY (investigator_id) AS (
    SELECT id, id FROM people
    UNION ALL
    SELECT theirs, min(changed.person_id)
    FROM labels changed
    JOIN links ON mine = changed.investigator_id
    JOIN recurring.labels present ON present.investigator_id = theirs
    WHERE changed.person_id < present.person_id
    GROUP BY theirs
)
SELECT investigator_id, person_id, count(*) OVER (PARTITION BY person_id) AS records FROM labels
