WITH arms AS (
    SELECT report_id, lat2 AS lat, lng2 AS lng, true AS inward FROM ({{roads}})
    UNION
    SELECT report_id, lat1, lng1, false FROM ({{roads}})
),
counts AS (SELECT DISTINCT report_id, hour_start, vehicles FROM ({{hourly_road_counts}})),
hours AS (
    SELECT
        lat, lng,
        sum(vehicles) FILTER (inward) AS arriving, sum(vehicles) FILTER (NOT inward) AS leaving
    FROM (SELECT *, count(*) OVER (PARTITION BY lat, lng) AS n_arms FROM arms)
    JOIN counts USING (report_id)
    GROUP BY lat, lng, hour_start, n_arms
    HAVING count(*) = n_arms AND arriving IS NOT NULL AND leaving IS NOT NULL
)
SELECT
    lat, lng, count(*) AS n_hours,
    sum(arriving)::BIGINT AS vehicles_in, sum(leaving)::BIGINT AS vehicles_out,
    (vehicles_in - vehicles_out) / nullif(vehicles_in + vehicles_out, 0) AS imbalance
FROM hours
GROUP BY lat, lng
