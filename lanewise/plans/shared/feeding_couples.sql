SELECT DISTINCT up.report_id AS upstream_id, down.report_id AS downstream_id
FROM ({{roads}}) up JOIN ({{roads}}) down ON up.lat2 = down.lat1 AND up.lng2 = down.lng1
WHERE up.report_id <> down.report_id AND NOT (down.lat2 = up.lat1 AND down.lng2 = up.lng1)
