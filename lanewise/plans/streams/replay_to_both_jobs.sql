SELECT
    10 * (row_number() OVER (ORDER BY file_name) - 1) AS batch_second,
    count(*) AS n_messages,
    coalesce(sum(copies) FILTER ({{well_formed}} AND vehicle_count > 0), 0)::BIGINT AS n_pairs,
    count(prediction) AS n_scored,
    avg(prediction) AS prediction_avg
FROM (
    SELECT
        *,
        CASE WHEN isfinite(avg_measured_time) AND isfinite(avg_speed)
            THEN round(3.55 * avg_measured_time + 6.22 * avg_speed, 6)
        END AS prediction
    FROM ({{parsed_reading_lines}})
    WHERE ends_with(file_name, '.csv')
)
LEFT JOIN (SELECT report_id, count(*) AS copies FROM ({{file_segments}}) GROUP BY ALL)
    USING (report_id)
GROUP BY file_name
