FROM (
    SELECT submission_id, submission_date, approval_date, expiry_date, unnest([
               if(approval_date < submission_date, 'approved_before_filed', NULL),
               if(expiry_date < approval_date, 'ends_before_approved', NULL),
               if(greatest(submission_date, approval_date) > DATE '2025-01-01',
                  'in_the_future', NULL),
               if(expiry_date - DATE '2025-01-01' > 1830, 'distant_expiry', NULL),
               if(approval_date IS NOT NULL AND expiry_date IS NULL
                  AND submission_type IS DISTINCT FROM 'Closure', 'approved_without_expiry', NULL)
           ]) AS problem
    FROM irb_submissions
)
WHERE problem IS NOT NULL
