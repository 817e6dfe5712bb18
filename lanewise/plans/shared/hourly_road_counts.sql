SELECT
    report_id, lat1, lng1, lat2, lng2, date_trunc('hour', measured_at) AS hour_start,
    sum(vehicle_count) AS vehicles
FROM readings
JOIN (SELECT DISTINCT report_id, lat1, lng1, lat2, lng2 FROM ({{roads}})) USING (report_id)
WHERE vehicle_count >= 0 AND measured_at IS NOT NULL
GROUP BY ALL
