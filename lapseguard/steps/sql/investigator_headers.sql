SELECT investigator_id, concat_ws(', ', email_address, 'admin@example.org') AS recipients
FROM investigators
WHERE trim(email_address, ' ') <> ''
