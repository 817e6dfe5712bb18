WITH flows AS (
    SELECT
        city1 AS from_city, city2 AS to_city, measured_at::DATE AS day,
        count(DISTINCT report_id) AS n_segments, sum(vehicle_count)::BIGINT AS vehicles,
        avg(avg_measured_time) FILTER (isfinite(avg_measured_time)) AS time_avg
    FROM readings JOIN segments USING (report_id)
    WHERE measured_at IS NOT NULL AND vehicle_count > 0 AND city1 <> city2
    GROUP BY ALL
)
SELECT forth.*, forth.vehicles - coalesce(back.vehicles, 0) AS net_vehicles
FROM flows forth
LEFT JOIN flows back
    ON back.from_city = forth.to_city AND back.to_city = forth.from_city AND back.day = forth.day
