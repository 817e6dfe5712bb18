WITH edits AS (
    SELECT * FROM segment_edits
    QUALIFY row_number() OVER (PARTITION BY report_id, edited_at ORDER BY edit_id DESC) = 1
),
placed AS (
    SELECT kept.*, edit_id, removed, city1, city2
    FROM ({{counted_messages}}) kept
    ASOF LEFT JOIN edits ON kept.report_id = edits.report_id AND kept.batch_start >= edits.edited_at
),
pairs AS (
    SELECT batch_start, avg_speed, vehicle_count, city1, city2 FROM placed WHERE NOT removed
    UNION ALL
    SELECT batch_start, avg_speed, vehicle_count, segments.city1, segments.city2
    FROM placed JOIN segments USING (report_id)
    WHERE edit_id IS NULL
)
SELECT
    batch_start, city1 AS city,
    count(*) AS n, avg(avg_speed) AS speed_avg, max(vehicle_count) AS count_max
FROM pairs
WHERE city1 = city2
GROUP BY ALL
