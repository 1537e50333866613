SELECT regbody, len(times) AS reviews, times[(reviews * 50 + 99) // 100] AS p50,
       times[(reviews * 90 + 99) // 100] AS p90, times[(reviews * 99 + 99) // 100] AS p99
FROM (
    SELECT regbody, list_sort(list((approval_date - submission_date)::INTEGER)) AS times
    FROM irb_submissions
    WHERE regbody IS NOT NULL AND approval_date >= submission_date
    GROUP BY regbody
)
