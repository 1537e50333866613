SELECT investigator_id, email_address FROM investigators WHERE replace(email_address, ' ', '') <> ''
