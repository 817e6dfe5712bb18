SELECT DISTINCT
    reading_id, report_id, measured_at, avg_measured_time, avg_speed, vehicle_count,
    median_measured_time, device_id, status
FROM ({{parsed_messages}})
WHERE {{well_formed}}
