SELECT
    floor((lat1 + lat2) * 32)::INT AS cell_row, floor((lng1 + lng2) * 32)::INT AS cell_col,
    hour(measured_at)::INT AS hour,
    count(DISTINCT report_id) AS n_segments, sum(vehicle_count)::BIGINT AS vehicles,
    sum(avg_speed * vehicle_count) / sum(vehicle_count) AS speed_weighted
FROM ({{moving_readings}}) JOIN segments USING (report_id)
WHERE measured_at IS NOT NULL
    AND abs(lat1) <= 90 AND abs(lat2) <= 90 AND abs(lng1) <= 180 AND abs(lng2) <= 180
GROUP BY ALL
