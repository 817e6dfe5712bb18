WITH reading_rows AS ({{parsed_reading_lines}}),
segment_rows AS ({{parsed_segment_lines}}),
checked AS (
    SELECT
        'readings' AS source, file_name, line_no, line,
        CASE
            WHEN n_fields < 9 THEN 'short'
            WHEN avg_measured_time IS NULL THEN 'bad_travel_time'
            WHEN avg_speed IS NULL THEN 'bad_speed'
            WHEN count_as_number IS NULL THEN 'bad_count'
        END AS reason,
        n_fields < 9
            OR report_id IN (SELECT report_id FROM segment_rows WHERE n_fields >= 9) AS fatal
    FROM reading_rows
    UNION ALL
    SELECT
        'segments', '', line_no, line,
        CASE
            WHEN n_fields < 9 THEN 'short'
            WHEN lat1 IS NULL OR lng1 IS NULL OR lat2 IS NULL OR lng2 IS NULL THEN 'bad_coordinate'
        END,
        n_fields < 9 OR report_id IN (SELECT report_id FROM reading_rows WHERE n_fields >= 9)
    FROM segment_rows
)
SELECT * FROM checked WHERE reason IS NOT NULL
