WITH usual AS (
    SELECT report_id, avg(avg_speed) AS usual_speed
    FROM readings
    WHERE vehicle_count > 0 AND isfinite(avg_speed)
    GROUP BY report_id
),
slow AS (
    SELECT
        *,
        measured_at - INTERVAL 10 MINUTE
            > lag(measured_at) OVER (PARTITION BY report_id ORDER BY measured_at) AS opens
    FROM ({{timed_messages}}) JOIN usual USING (report_id)
    WHERE avg_speed < usual_speed / 2
),
alerts AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY report_id ORDER BY measured_at) AS alert
    FROM slow
)
SELECT
    report_id, min(measured_at) AS started_at, max(measured_at) AS last_slow_at,
    count(*) AS n, min(avg_speed) AS speed_min, usual_speed
FROM alerts
GROUP BY report_id, alert, usual_speed
