WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *
    FROM ({{roads}})
    JOIN (SELECT report_id, avg(avg_measured_time) AS cost FROM ({{timed_readings}}) GROUP BY 1)
        USING (report_id)
),
best(lat, lng, seconds) USING KEY (lat, lng) AS (
    SELECT DISTINCT lat2, lng2, 0::DOUBLE FROM ({{roads}}) WHERE city1 <> city2
    UNION ALL
    SELECT lat2, lng2, min(best.seconds + cost)
    FROM best
    JOIN edges ON lat1 = best.lat AND lng1 = best.lng
    LEFT JOIN recurring.best known ON known.lat = lat2 AND known.lng = lng2
    WHERE known.seconds IS NULL OR best.seconds + cost < known.seconds
    GROUP BY lat2, lng2
)
SELECT * FROM best
