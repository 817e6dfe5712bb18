SELECT *, time_bucket(INTERVAL 5 MINUTE, measured_at) AS slot_start
FROM ({{counted_messages}})
WHERE isfinite(avg_measured_time) AND isfinite(avg_speed) AND measured_at IS NOT NULL
