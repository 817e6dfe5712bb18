SELECT
    reading_id, report_id, measured_at, avg_measured_time, avg_speed, vehicle_count,
    street1, lat1, lng1, city1, street2, lat2, lng2, city2,
    (
        lat1 > 56 AND lat1 < 57 AND lng1 > 10 AND lng1 < 11
        AND lat2 > 56 AND lat2 < 57 AND lng2 > 10 AND lng2 < 11
    ) IS TRUE AS in_box
FROM readings JOIN segments USING (report_id)
