WITH ends AS (
    SELECT report_id, lat1 AS lat, lng1 AS lng FROM segments
    UNION
    SELECT report_id, lat2, lng2 FROM segments
)
SELECT DISTINCT a.report_id, b.report_id AS neighbour_id
FROM ends a JOIN ends b USING (lat, lng)
WHERE isfinite(lat) AND isfinite(lng) AND a.report_id <> b.report_id
