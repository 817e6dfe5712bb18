WITH problems AS (
    SELECT report_id, 'repeated_key' AS problem FROM segments GROUP BY 1 HAVING count(*) > 1
    UNION
    SELECT report_id, 'conflicting_key' FROM (SELECT DISTINCT * FROM segments)
    GROUP BY 1 HAVING count(*) > 1
    UNION
    SELECT report_id, 'empty_key' FROM segments WHERE report_id = ''
    UNION
    SELECT report_id, 'missing_name' FROM segments
    WHERE (street1 <> '' AND street2 <> '' AND city1 <> '' AND city2 <> '') IS NOT TRUE
    UNION
    SELECT report_id, 'bad_coordinate' FROM segments
    WHERE (abs(lat1) <= 90 AND abs(lat2) <= 90 AND abs(lng1) <= 180 AND abs(lng2) <= 180)
        IS NOT TRUE
)
SELECT
    *,
    (SELECT count(*) FROM segments WHERE segments.report_id = problems.report_id) AS n_rows,
    (SELECT count(*) FROM readings WHERE readings.report_id = problems.report_id) AS n_readings
FROM problems
