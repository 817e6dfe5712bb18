SELECT
    report_id, measured_at::DATE AS day, count(*) AS n,
    count(DISTINCT time_bucket(INTERVAL 5 MINUTE, measured_at)) AS n_slots,
    coalesce(sum(vehicle_count) FILTER (vehicle_count > 0), 0)::BIGINT AS vehicles,
    sum(avg_speed * vehicle_count) FILTER (vehicle_count > 0 AND isfinite(avg_speed))
        / sum(vehicle_count) FILTER (vehicle_count > 0 AND isfinite(avg_speed)) AS speed_weighted,
    {{finite_statistics}}
FROM readings
WHERE report_id IS NOT NULL AND measured_at IS NOT NULL
GROUP BY 1, 2
