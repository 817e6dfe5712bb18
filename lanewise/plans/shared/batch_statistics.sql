-- From the readings `kept`, which have a `batch`: statistics overall and by place.
WITH pairs AS (SELECT * FROM kept JOIN ({{file_segments}}) USING (report_id)),
overall AS (
    SELECT batch, 'all' AS scope, '' AS name, count(report_id) AS n, {{capped_statistics}}
    FROM (SELECT DISTINCT batch FROM kept) LEFT JOIN pairs USING (batch)
    GROUP BY batch
)
SELECT * REPLACE (
    coalesce(time_avg, 0) AS time_avg,
    coalesce(speed_avg, 0) AS speed_avg,
    coalesce(count_avg, 0) AS count_avg
)
FROM overall
UNION ALL
SELECT batch, scope, name, count(*), {{capped_statistics}}
FROM ({{pairs_by_place}})
GROUP BY batch, scope, name
