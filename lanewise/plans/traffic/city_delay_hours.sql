WITH used AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY report_id ORDER BY avg_measured_time) * 100
            >= count(*) OVER (PARTITION BY report_id) * 15 AS past_p15
    FROM ({{timed_readings}})
    WHERE measured_at IS NOT NULL
),
free AS (SELECT report_id, min(avg_measured_time) AS free_time FROM used WHERE past_p15 GROUP BY 1)
SELECT
    city1 AS city, measured_at::DATE AS day, sum(vehicle_count)::BIGINT AS vehicles,
    sum(vehicle_count * avg_measured_time / 3600) AS travel_hours,
    sum(vehicle_count * greatest(avg_measured_time - free_time, 0) / 3600) AS delay_hours
FROM used JOIN free USING (report_id) JOIN segments USING (report_id)
WHERE city1 = city2
GROUP BY ALL
