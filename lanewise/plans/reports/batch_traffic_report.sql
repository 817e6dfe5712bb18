WITH pairs AS (SELECT * FROM ({{measured_lines}}) JOIN ({{file_segments}}) USING (report_id))
SELECT 'box' AS scope, '' AS name, count(*) AS n, {{capped_statistics}}
FROM pairs
WHERE lat1 > 56 AND lat1 < 57 AND lng1 > 10 AND lng1 < 11
    AND lat2 > 56 AND lat2 < 57 AND lng2 > 10 AND lng2 < 11
UNION ALL
SELECT scope, name, count(*), {{capped_statistics}} FROM ({{pairs_by_place}}) GROUP BY scope, name
