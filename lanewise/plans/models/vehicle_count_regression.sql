WITH points AS (
    SELECT
        avg_measured_time, avg_speed, vehicle_count AS label,
        CASE WHEN measured_at < TIMESTAMP '2025-05-15' THEN 'train' ELSE 'test' END AS split
    FROM readings
    WHERE measured_at IS NOT NULL AND vehicle_count > 0
        AND isfinite(avg_measured_time) AND isfinite(avg_speed)
),
model AS (
    SELECT {{least_squares}}, CASE WHEN determinant > 0 THEN avg(label) END AS baseline
    FROM points
    WHERE split = 'train'
),
errors AS (
    SELECT *, label - intercept - coef_time * avg_measured_time - coef_speed * avg_speed AS error
    FROM points, model
)
SELECT
    split, count(*) AS n, intercept, coef_time, coef_speed,
    sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae,
    sqrt(avg((label - baseline) ** 2)) AS baseline_rmse
FROM errors
GROUP BY ALL
