SELECT *, 3.55::DOUBLE * avg_measured_time + 6.22::DOUBLE * avg_speed AS label
FROM ({{parsed_reading_lines}})
WHERE n_fields >= 9 AND isfinite(avg_measured_time) AND isfinite(avg_speed)
