avg(avg_measured_time) AS time_avg,
least(500, min(avg_measured_time) FILTER (NOT isnan(avg_measured_time))) AS time_min,
greatest(0, max(avg_measured_time) FILTER (NOT isnan(avg_measured_time))) AS time_max,
avg(avg_speed) AS speed_avg,
least(500, min(avg_speed) FILTER (NOT isnan(avg_speed))) AS speed_min,
greatest(0, max(avg_speed) FILTER (NOT isnan(avg_speed))) AS speed_max,
avg(vehicle_count) AS count_avg,
least(500, min(vehicle_count::DOUBLE) FILTER (NOT isnan(vehicle_count))) AS count_min,
greatest(0, max(vehicle_count::DOUBLE) FILTER (NOT isnan(vehicle_count))) AS count_max
