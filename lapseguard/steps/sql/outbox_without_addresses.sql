SELECT * EXCLUDE (sender, recipients, body) FROM outbox
