WITH ranked AS (
    SELECT
        report_id, avg_measured_time AS seconds,
        count(*) OVER (PARTITION BY report_id ORDER BY avg_measured_time) AS at_or_below,
        count(*) OVER (PARTITION BY report_id) AS total
    FROM ({{timed_readings}})
)
SELECT
    report_id, count(*) AS n,
    min(seconds) FILTER (at_or_below * 100 >= total * 15) AS time_p15,
    min(seconds) FILTER (at_or_below * 100 >= total * 50) AS time_p50,
    min(seconds) FILTER (at_or_below * 100 >= total * 95) AS time_p95,
    time_p95 / time_p50 AS buffer_ratio
FROM ranked
GROUP BY report_id
