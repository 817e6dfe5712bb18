SELECT zone_id, zone_name, count(report_id) AS n, {{capped_statistics}}
FROM map_zones
LEFT JOIN (SELECT * FROM readings JOIN segments USING (report_id))
    ON NOT isnan(lat_max) AND NOT isnan(lng_max)
    AND lat1 > lat_min AND lat1 < lat_max AND lng1 > lng_min AND lng1 < lng_max
    AND lat2 > lat_min AND lat2 < lat_max AND lng2 > lng_min AND lng2 < lng_max
GROUP BY zone_id, zone_name
