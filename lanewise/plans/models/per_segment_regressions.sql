WITH fits AS (
    SELECT
        report_id, count(*) AS n,
        regr_intercept(avg_speed, vehicle_count) AS intercept,
        regr_slope(avg_speed, vehicle_count) AS slope,
        CASE WHEN min(avg_speed) < max(avg_speed) THEN regr_r2(avg_speed, vehicle_count) END AS r2
    FROM ({{moving_readings}})
    GROUP BY report_id
    HAVING count(*) >= 20 AND count(DISTINCT vehicle_count) > 1
)
SELECT
    report_id, n,
    if(abs(intercept) < 1e-9, 0, intercept) AS intercept,
    if(abs(slope) < 1e-9, 0, slope) AS slope,
    if(abs(r2) < 1e-9, 0, r2) AS r2
FROM fits
