n_fields >= 9
    AND avg_measured_time IS NOT NULL AND avg_speed IS NOT NULL AND vehicle_count IS NOT NULL
