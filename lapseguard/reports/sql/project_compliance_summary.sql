WITH board_ends AS (
    SELECT project, max(expiry_date) AS ends
    FROM irb_submissions
    WHERE regbody IS NOT NULL
    GROUP BY project, regbody
), approvals AS (
    SELECT project, count(ends) AS boards,
           count(*) FILTER (ends < DATE '2025-01-01') AS boards_expired,
           min(ends) FILTER (ends >= DATE '2025-01-01') AS next_expiry
    FROM (SELECT DISTINCT project FROM projects WHERE project IS NOT NULL)
    LEFT JOIN board_ends USING (project)
    GROUP BY project
), addresses AS (
    SELECT project, nullif(lower(trim(emailaddress, ' ')), '') AS address FROM projectemails
)
SELECT approvals.*, count(DISTINCT address) AS contacts, count(DISTINCT investigator_id) AS staff,
       count(DISTINCT investigator_id) FILTER (
           least(apl_expiry_date, gcp_expiry_date, hsp_expiry_date) < DATE '2025-01-01'
       ) AS staff_expired
FROM approvals
LEFT JOIN addresses USING (project)
LEFT JOIN investigators ON lower(trim(email_address, ' ')) = address
GROUP BY ALL
