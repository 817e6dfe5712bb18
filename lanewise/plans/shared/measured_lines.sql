SELECT report_id, avg_measured_time, avg_speed, count_as_number AS vehicle_count
FROM ({{parsed_reading_lines}})
WHERE n_fields >= 9
    AND avg_measured_time IS NOT NULL AND avg_speed IS NOT NULL AND count_as_number IS NOT NULL
