SELECT
    report_id, time_bucket(INTERVAL 5 MINUTE, measured_at) AS slot_start,
    count(*) AS n, avg(avg_speed) AS speed, sum(vehicle_count) AS vehicles
FROM ({{moving_readings}})
WHERE measured_at IS NOT NULL
GROUP BY ALL
