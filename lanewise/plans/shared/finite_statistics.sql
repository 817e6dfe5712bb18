avg(avg_measured_time) FILTER (isfinite(avg_measured_time)) AS time_avg,
min(avg_measured_time) FILTER (isfinite(avg_measured_time)) AS time_min,
max(avg_measured_time) FILTER (isfinite(avg_measured_time)) AS time_max,
avg(avg_speed) FILTER (isfinite(avg_speed)) AS speed_avg,
min(avg_speed) FILTER (isfinite(avg_speed)) AS speed_min,
max(avg_speed) FILTER (isfinite(avg_speed)) AS speed_max,
avg(vehicle_count) AS count_avg,
min(vehicle_count)::DOUBLE AS count_min,
max(vehicle_count)::DOUBLE AS count_max
