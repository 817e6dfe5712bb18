WITH ways AS (
    SELECT lat1, lng1, lat2, lng2, hour_start, sum(vehicles) AS vehicles
    FROM ({{hourly_road_counts}})
    GROUP BY ALL
)
SELECT
    forth.lat1, forth.lng1, forth.lat2, forth.lng2, hour(forth.hour_start)::INT AS hour,
    count(*) AS n_days,
    sum(forth.vehicles)::BIGINT AS vehicles_forth, sum(back.vehicles)::BIGINT AS vehicles_back,
    vehicles_forth / nullif(vehicles_forth + vehicles_back, 0) AS share_forth
FROM ways forth
JOIN ways back
    ON back.lat1 = forth.lat2 AND back.lng1 = forth.lng2
    AND back.lat2 = forth.lat1 AND back.lng2 = forth.lng1 AND back.hour_start = forth.hour_start
WHERE forth.lat1 < forth.lat2 OR (forth.lat1 = forth.lat2 AND forth.lng1 < forth.lng2)
GROUP BY 1, 2, 3, 4, 5
