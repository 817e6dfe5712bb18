SELECT *, time_bucket(INTERVAL 10 SECOND, arrived_at) AS batch_start
FROM ({{parsed_messages}})
WHERE {{well_formed}} AND vehicle_count > 0
