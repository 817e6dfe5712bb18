WITH RECURSIVE touching AS MATERIALIZED ({{touching_segments}}),
speeds(report_id, speed, hops) USING KEY (report_id) AS (
    SELECT report_id, avg(avg_speed), 0 FROM ({{moving_readings}}) GROUP BY report_id
    UNION ALL
    SELECT neighbour_id, avg(speed), max(hops) + 1
    FROM speeds JOIN touching USING (report_id)
    WHERE neighbour_id NOT IN (SELECT report_id FROM recurring.speeds)
    GROUP BY neighbour_id
)
SELECT * FROM (SELECT DISTINCT report_id FROM segments) LEFT JOIN speeds USING (report_id)
