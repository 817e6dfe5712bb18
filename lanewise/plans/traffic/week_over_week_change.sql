WITH daily AS (
    SELECT
        city1 AS city, street1 AS street, measured_at::DATE AS day,
        sum(vehicle_count)::BIGINT AS vehicles, avg(avg_speed) AS speed_avg
    FROM ({{moving_readings}}) JOIN segments USING (report_id)
    WHERE measured_at IS NOT NULL AND street1 = street2 AND city1 = city2
    GROUP BY ALL
)
SELECT
    daily.*,
    daily.vehicles / earlier.vehicles AS vehicles_ratio,
    daily.speed_avg / earlier.speed_avg AS speed_ratio
FROM daily
LEFT JOIN daily earlier
    ON earlier.city = daily.city AND earlier.street = daily.street AND earlier.day = daily.day - 7
