SELECT
    if(grouping(city1), 'all', 'city') AS scope, coalesce(city1, '') AS name,
    list(avg_speed) AS speeds
FROM readings JOIN segments USING (report_id)
WHERE city1 = city2 AND vehicle_count > 0 AND isfinite(avg_speed)
GROUP BY ROLLUP (city1)
