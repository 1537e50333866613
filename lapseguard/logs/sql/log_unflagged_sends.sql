WITH lines AS (
    SELECT *, lag(line) OVER file AS line_before, lead(line, 1, '') OVER file AS line_after
    FROM (SELECT DISTINCT * FROM log_lines)
    WHERE regexp_matches(line, '^(STARTED at |QUEUED, |SENT at |FLAGGED, )')
    WINDOW file AS (PARTITION BY log_file ORDER BY line_no)
), sends AS (
    SELECT *, regexp_extract(line_before, '^QUEUED, cert: (APL|GCP|HSP), id: (\d{1,18}), to: ',
                             ['cert', 'id']) AS queued
    FROM lines
    WHERE line LIKE 'SENT%' AND line_before LIKE 'QUEUED%' AND line_after NOT LIKE 'FLAGGED%'
)
SELECT log_file, line_no, nullif(queued.cert, '') AS cert,
       nullif(queued.id, '')::BIGINT AS investigator_id
FROM sends
