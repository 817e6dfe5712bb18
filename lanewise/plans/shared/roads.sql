SELECT * FROM segments
WHERE isfinite(lat1) AND isfinite(lng1) AND isfinite(lat2) AND isfinite(lng2)
