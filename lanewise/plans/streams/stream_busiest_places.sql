WITH pairs AS (SELECT * FROM ({{counted_messages}}) JOIN ({{file_segments}}) USING (report_id))
SELECT
    batch_start, scope, name, max(vehicle_count) AS count_max,
    row_number() OVER (PARTITION BY batch_start, scope ORDER BY count_max DESC, name) AS rank
FROM ({{pairs_by_place}})
GROUP BY batch_start, scope, name
