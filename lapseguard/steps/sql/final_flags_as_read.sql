SELECT investigator_id, coalesce(apl_30_day_sent, 0) AS apl_30_day_sent,
       coalesce(gcp_30_day_sent, 0) AS gcp_30_day_sent,
       coalesce(hsp_30_day_sent, 0) AS hsp_30_day_sent
FROM investigators
