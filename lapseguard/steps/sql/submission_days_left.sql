SELECT submission_id, date_diff('day', DATE '2025-01-01', expiry_date)::INTEGER AS days_left
FROM irb_submissions
