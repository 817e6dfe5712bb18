WITH slots AS (
    SELECT
        *,
        date_diff('minute', slot_start, lead(slot_start) OVER onward) // 5 AS step,
        lead(speed) OVER onward AS next_speed
    FROM ({{slot_speeds}})
    WINDOW onward AS (PARTITION BY report_id ORDER BY slot_start)
),
series AS (
    SELECT report_id, slot_start, n, speed FROM slots
    UNION ALL
    SELECT report_id, slot_start + to_minutes(5 * i), 0, speed + (next_speed - speed) * i / step
    FROM slots JOIN range(1, 6) AS gap(i) ON i < step AND step <= 6
)
SELECT
    *,
    avg(speed) OVER (
        PARTITION BY report_id ORDER BY slot_start RANGE INTERVAL 55 MINUTE PRECEDING
    ) AS speed_hour
FROM series
