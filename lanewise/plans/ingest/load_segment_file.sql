WITH incoming AS (
    SELECT * EXCLUDE (line_no, line, n_fields)
    FROM ({{parsed_segment_lines}})
    WHERE n_fields >= 9
        AND isfinite(lat1) AND isfinite(lng1) AND isfinite(lat2) AND isfinite(lng2)
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY line_no DESC) = 1
)
SELECT
    *,
    CASE
        WHEN report_id NOT IN (SELECT report_id FROM segments) THEN 'inserted'
        WHEN report_id IN (SELECT report_id FROM (FROM segments EXCEPT FROM incoming))
            THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM incoming
UNION ALL
SELECT *, 'kept' FROM segments ANTI JOIN incoming USING (report_id)
