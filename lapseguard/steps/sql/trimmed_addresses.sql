SELECT investigator_id, trim(email_address, ' ') AS trimmed FROM investigators
