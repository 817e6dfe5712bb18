WITH free AS (
    SELECT report_id, list(avg_speed ORDER BY avg_speed)[(count(*) * 85 + 99) // 100] AS free_speed
    FROM ({{moving_readings}})
    WHERE measured_at IS NOT NULL
    GROUP BY report_id
),
congested AS (
    SELECT
        *,
        epoch(slot_start) - 300 * row_number() OVER (PARTITION BY report_id ORDER BY slot_start)
            AS run
    FROM ({{slot_speeds}}) JOIN free USING (report_id)
    WHERE speed < free_speed / 2
)
SELECT
    report_id, min(slot_start) AS started_at, max(slot_start) + INTERVAL 5 MINUTE AS ended_at,
    min(speed) AS speed_min, sum(vehicles)::BIGINT AS vehicles, free_speed
FROM congested
GROUP BY report_id, run, free_speed
HAVING count(*) >= 3
