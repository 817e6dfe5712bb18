SELECT
    report_id, measured_at, arrived_at, avg_measured_time, avg_speed, vehicle_count,
    count(*) OVER (PARTITION BY report_id) AS n
FROM ({{parsed_messages}})
WHERE n_fields >= 9 AND isfinite(avg_measured_time) AND isfinite(avg_speed)
    AND measured_at IS NOT NULL AND vehicle_count >= 0
QUALIFY row_number() OVER (
    PARTITION BY report_id
    ORDER BY measured_at DESC, arrived_at DESC, topic_partition DESC, msg_offset DESC
) = 1
