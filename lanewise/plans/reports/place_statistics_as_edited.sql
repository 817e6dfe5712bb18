WITH edits AS (
    SELECT * FROM segment_edits
    QUALIFY row_number() OVER (PARTITION BY report_id, edited_at ORDER BY edit_id DESC) = 1
),
placed AS (
    SELECT timed.*, edit_id, removed, street1, street2, city1, city2
    FROM (SELECT * FROM readings WHERE measured_at IS NOT NULL) timed
    ASOF LEFT JOIN edits ON timed.report_id = edits.report_id AND measured_at >= edited_at
),
pairs AS (
    SELECT * FROM placed WHERE NOT removed
    UNION ALL BY NAME
    SELECT avg_measured_time, avg_speed, vehicle_count, segments.*
    FROM placed JOIN segments USING (report_id)
    WHERE edit_id IS NULL
)
SELECT scope, name, count(*) AS n, {{capped_statistics}}
FROM ({{pairs_by_place}})
GROUP BY scope, name
