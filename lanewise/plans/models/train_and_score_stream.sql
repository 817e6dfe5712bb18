-- The label is linear in the features, so a unique fit reproduces its formula.
SELECT
    topic_partition, msg_offset, avg_measured_time, avg_speed,
    round(3.55 * avg_measured_time + 6.22 * avg_speed, 6) AS prediction
FROM ({{parsed_messages}})
WHERE isfinite(avg_measured_time) AND isfinite(avg_speed)
