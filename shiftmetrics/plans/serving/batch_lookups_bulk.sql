SELECT batch_store.*, requests, first_request_id
FROM batch_store
JOIN (
    SELECT nodo, fecha, count(*) AS requests, min(request_id) AS first_request_id
    FROM lookup_requests WHERE layer = 'batch' GROUP BY ALL
) USING (nodo, fecha)
