WITH points AS (
    SELECT
        date_trunc('hour', arrived_at) AS hour_start,
        avg_measured_time, avg_speed, vehicle_count AS label
    FROM ({{counted_messages}})
    WHERE isfinite(avg_measured_time) AND isfinite(avg_speed)
),
models AS (
    SELECT hours.hour_start, count(*) AS n_seen, {{least_squares}}
    FROM (SELECT DISTINCT hour_start FROM points) hours
    JOIN points ON points.hour_start <= hours.hour_start
    GROUP BY hours.hour_start
),
errors AS (
    SELECT
        points.hour_start,
        sqrt(avg((label - intercept - coef_time * avg_measured_time - coef_speed * avg_speed) ** 2))
            AS previous_rmse
    FROM points ASOF JOIN models ON points.hour_start > models.hour_start
    GROUP BY points.hour_start
)
SELECT hour_start, n_seen, intercept, coef_time, coef_speed, previous_rmse
FROM models LEFT JOIN errors USING (hour_start)
