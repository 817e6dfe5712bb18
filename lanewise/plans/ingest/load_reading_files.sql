SELECT
    file_name, line_no, reading_id, report_id, measured_at, avg_measured_time, avg_speed,
    vehicle_count, median_measured_time, device_id, status
FROM ({{parsed_reading_lines}})
WHERE {{well_formed}}
