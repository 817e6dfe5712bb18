SELECT
    city1 AS city, isodow(measured_at)::INT AS weekday, hour(measured_at)::INT AS hour,
    count(*) AS n, count(DISTINCT measured_at::DATE) AS n_days,
    avg(vehicle_count) AS count_avg, avg(avg_speed) AS speed_avg,
    stddev_samp(avg_speed) AS speed_stddev
FROM ({{moving_readings}}) JOIN segments USING (report_id)
WHERE measured_at IS NOT NULL AND city1 = city2
GROUP BY ALL
