WITH delivered AS (
    FROM outbox WHERE kind = 'notice' AND message_id IN (SELECT message_id FROM receipts WHERE ok)
)
SELECT investigator_id,
       if(bool_or(rule = 'cert_first' AND cert = 'APL' AND expiry_date = apl_expiry_date),
          1, max(apl_60_day_sent)) AS apl_60_day_sent,
       if(bool_or(rule = 'cert_first' AND cert = 'GCP' AND expiry_date = gcp_expiry_date),
          1, max(gcp_60_day_sent)) AS gcp_60_day_sent,
       if(bool_or(rule = 'cert_first' AND cert = 'HSP' AND expiry_date = hsp_expiry_date),
          1, max(hsp_60_day_sent)) AS hsp_60_day_sent,
       if(bool_or(rule = 'cert_final' AND cert = 'APL' AND expiry_date = apl_expiry_date),
          1, max(apl_30_day_sent)) AS apl_30_day_sent,
       if(bool_or(rule = 'cert_final' AND cert = 'GCP' AND expiry_date = gcp_expiry_date),
          1, max(gcp_30_day_sent)) AS gcp_30_day_sent,
       if(bool_or(rule = 'cert_final' AND cert = 'HSP' AND expiry_date = hsp_expiry_date),
          1, max(hsp_30_day_sent)) AS hsp_30_day_sent
FROM investigators LEFT JOIN delivered USING (investigator_id)
GROUP BY investigator_id
