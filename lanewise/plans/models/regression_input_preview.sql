SELECT
    file_name, line_no, [avg_measured_time, avg_speed] AS features, label,
    count(*) OVER () AS n_total
FROM ({{training_lines}})
ORDER BY file_name, line_no
LIMIT 10
