WITH jams AS (SELECT DISTINCT report_id, slot_start FROM ({{timed_messages}}) WHERE avg_speed < 20)
SELECT
    upstream_id, downstream_id, down.slot_start,
    min(date_diff('minute', down.slot_start, up.slot_start))::INT AS lag_minutes
FROM ({{feeding_couples}})
JOIN jams down ON down.report_id = downstream_id
JOIN jams up ON up.report_id = upstream_id
WHERE date_diff('minute', down.slot_start, up.slot_start) IN (5, 10, 15)
GROUP BY 1, 2, 3
