SELECT investigator_id,
       strftime(apl_expiry_date, '%Y-%m-%d') AS apl_expiry_date,
       strftime(gcp_expiry_date, '%Y-%m-%d') AS gcp_expiry_date,
       strftime(hsp_expiry_date, '%Y-%m-%d') AS hsp_expiry_date
FROM investigators
