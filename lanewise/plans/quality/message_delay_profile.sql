WITH delays AS (
    SELECT
        topic_partition, epoch_us(arrived_at) - epoch_us(measured_at) AS microseconds,
        unnest([0, 10, 30, 60, 300, 900, 1800, 3600, 7200]) AS tolerance_seconds
    FROM ({{parsed_messages}})
    WHERE {{well_formed}}
        AND isfinite(avg_measured_time) AND isfinite(avg_speed) AND measured_at IS NOT NULL
)
SELECT
    topic_partition, tolerance_seconds,
    count(*) FILTER (microseconds > tolerance_seconds * 1e6) AS n_late,
    count(*) AS n, n_late / n AS share_late
FROM delays
GROUP BY topic_partition, tolerance_seconds
