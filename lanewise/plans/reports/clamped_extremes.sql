WITH pairs AS (
    SELECT
        *,
        unnest(['time', 'speed', 'count']) AS measure,
        unnest([avg_measured_time, avg_speed, vehicle_count]) AS value
    FROM readings JOIN segments USING (report_id)
),
extremes AS (
    SELECT
        scope, name, measure,
        min(value) FILTER (NOT isnan(value)) AS low, max(value) FILTER (NOT isnan(value)) AS high
    FROM ({{pairs_by_place}})
    GROUP BY ALL
)
SELECT scope, name, measure, 'min' AS stat, 500::DOUBLE AS reported, low AS measured
FROM extremes
WHERE low > 500 OR low IS NULL
UNION ALL
SELECT scope, name, measure, 'max', 0, high FROM extremes WHERE high < 0 OR high IS NULL
