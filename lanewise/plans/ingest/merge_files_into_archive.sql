WITH incoming AS (
    SELECT
        reading_id, report_id, measured_at, avg_measured_time, avg_speed, vehicle_count,
        median_measured_time, device_id, status
    FROM ({{parsed_reading_lines}})
    WHERE file_name LIKE '%.csv' AND {{well_formed}} AND reading_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT
    *,
    CASE WHEN reading_id IN (SELECT reading_id FROM readings) THEN 'replaced' ELSE 'inserted' END
        AS action
FROM incoming
UNION ALL
SELECT *, 'kept' FROM readings ANTI JOIN incoming USING (reading_id)
