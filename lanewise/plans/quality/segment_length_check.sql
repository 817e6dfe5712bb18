WITH lengths AS (
    SELECT report_id, avg(avg_measured_time * avg_speed / 3.6) AS implied_metres
    FROM ({{timed_readings}})
    WHERE isfinite(avg_speed) AND avg_speed > 0
    GROUP BY report_id
),
shapes AS (
    SELECT DISTINCT report_id, lat1, lng1, lat2, lng2
    FROM segments
    WHERE abs(lat1) <= 90 AND abs(lat2) <= 90 AND abs(lng1) <= 180 AND abs(lng2) <= 180
)
SELECT
    *,
    2 * 6371000 * asin(sqrt(least(
        1,
        sin(radians(lat2 - lat1) / 2) ** 2
            + cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lng2 - lng1) / 2) ** 2
    ))) AS straight_metres,
    CASE WHEN straight_metres >= 1 THEN implied_metres / straight_metres END AS ratio
FROM shapes JOIN lengths USING (report_id)
