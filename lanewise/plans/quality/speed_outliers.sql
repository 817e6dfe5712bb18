WITH used AS (SELECT * FROM readings WHERE vehicle_count > 0 AND isfinite(avg_speed)),
medians AS (
    SELECT report_id, list_sort(list(avg_speed))[(count(*) + 1) // 2] AS speed_median
    FROM used
    GROUP BY report_id
    HAVING count(*) >= 20
),
norms AS (
    SELECT
        report_id, speed_median,
        list_sort(list(abs(avg_speed - speed_median)))[(count(*) + 1) // 2] AS speed_mad
    FROM used JOIN medians USING (report_id)
    GROUP BY 1, 2
)
SELECT reading_id, report_id, measured_at, avg_speed, speed_median, speed_mad
FROM used JOIN norms USING (report_id)
WHERE abs(avg_speed - speed_median) > 10 * greatest(speed_mad, 1)
