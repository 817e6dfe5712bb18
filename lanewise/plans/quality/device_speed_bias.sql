WITH speeds AS (
    SELECT
        report_id, time_bucket(INTERVAL 5 MINUTE, measured_at) AS slot_start, device_id,
        avg(avg_speed) AS speed
    FROM ({{moving_readings}})
    GROUP BY ALL
),
excesses AS (
    SELECT report_id, own.device_id, avg(own.speed - other.speed) AS excess
    FROM speeds own JOIN speeds other USING (report_id, slot_start)
    WHERE own.device_id <> other.device_id
    GROUP BY report_id, own.device_id, slot_start
)
SELECT
    report_id, device_id, count(*) AS n_slots,
    avg(excess) AS speed_bias, stddev_samp(excess) / sqrt(count(*)) AS standard_error
FROM excesses
GROUP BY ALL
HAVING count(*) >= 12
