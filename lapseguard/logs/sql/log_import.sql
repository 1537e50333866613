-- Cuts each line into fields at a control character that is put in front of every label.
WITH parsed AS (
    SELECT *, regexp_extract(line, '^[A-Z]+') AS event,
           regexp_extract(
               line, '^(?:STARTED|SENT|FAILED|ABORTED|IDLE) at (\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)', 1
           ) AS time_text,
           if(try_cast(time_text AS TIMESTAMP)::VARCHAR = time_text,
              try_cast(time_text AS TIMESTAMP), NULL) AS own_time,
           string_split(regexp_replace(
               line, ', (rule|horizon|to|project|regbody|expiry|name|cert|count|id|flag|error): ',
               chr(1) || '\1=', 'g'
           ), chr(1))[2:] AS fields
    FROM (SELECT DISTINCT * FROM log_lines)
), events AS (
    SELECT *, [f[8:] FOR f IN fields IF f LIKE 'expiry=%'][1] AS expiry_text
    FROM parsed
    WHERE own_time IS NOT NULL OR regexp_matches(line, '^(DUE|QUEUED|FLAGGED), ')
)
SELECT log_file, line_no, event,
       last_value(own_time IGNORE NULLS) OVER (PARTITION BY log_file ORDER BY line_no) AS logged_at,
       [f[4:] FOR f IN fields IF f LIKE 'to=%'][1] AS recipients,
       [f[9:] FOR f IN fields IF f LIKE 'project=%'][1] AS project,
       [f[9:] FOR f IN fields IF f LIKE 'regbody=%'][1] AS regbody,
       [f[6:] FOR f IN fields IF f LIKE 'name=%'][1] AS name,
       [f[6:] FOR f IN fields IF f LIKE 'cert=%'][1] AS cert,
       [f[7:] FOR f IN fields IF f LIKE 'error=%'][1] AS error,
       if(length(expiry_text) = 10 AND try_cast(expiry_text AS DATE)::VARCHAR = expiry_text,
          try_cast(expiry_text AS DATE), NULL) AS expiry_date
FROM events
