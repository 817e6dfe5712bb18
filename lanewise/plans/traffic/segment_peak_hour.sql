WITH slots AS (
    SELECT
        report_id, time_bucket(INTERVAL 5 MINUTE, measured_at) AS slot_start,
        sum(vehicle_count) AS vehicles
    FROM readings
    WHERE report_id IS NOT NULL AND measured_at IS NOT NULL AND vehicle_count > 0
    GROUP BY ALL
),
candidates AS (
    SELECT
        *,
        sum(vehicles) OVER (
            PARTITION BY report_id ORDER BY slot_start
            RANGE BETWEEN CURRENT ROW AND INTERVAL 55 MINUTE FOLLOWING
        ) AS volume
    FROM slots
)
SELECT
    report_id, slot_start::DATE AS day,
    first(slot_start ORDER BY volume DESC, slot_start) AS peak_start,
    max(volume)::BIGINT AS peak_vehicles, sum(vehicles)::BIGINT AS day_vehicles
FROM candidates
GROUP BY 1, 2
