SELECT message_id, coalesce(list_aggregate(recipients, 'string_agg', ', '), '') AS header_to,
       coalesce(list_aggregate(recipients, 'string_agg', ';'), '') AS log_to
FROM outbox
