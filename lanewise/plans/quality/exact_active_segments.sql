SELECT
    period, date_trunc(period, measured_at)::TIMESTAMP AS period_start, count(*) AS n,
    count(DISTINCT report_id) AS n_segments, count(DISTINCT device_id) AS n_devices
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS period FROM readings)
WHERE measured_at IS NOT NULL
GROUP BY ALL
