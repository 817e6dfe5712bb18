SELECT * FROM readings
WHERE report_id IS NOT NULL AND vehicle_count > 0 AND isfinite(avg_speed) AND avg_speed > 0
