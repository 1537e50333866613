SELECT message_id, strftime(attempted_at, '%Y-%m-%d %H:%M:%S') AS logged_text FROM receipts
