SELECT submission_id, expiry_date FROM irb_submissions WHERE expiry_date - DATE '2025-01-01' <= 61
