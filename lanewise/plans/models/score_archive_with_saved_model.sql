-- The label is linear in the features, so a unique fit reproduces its formula.
SELECT
    reading_id, avg_measured_time, avg_speed,
    CASE WHEN isfinite(avg_measured_time) AND isfinite(avg_speed)
        THEN round(3.55 * avg_measured_time + 6.22 * avg_speed, 6) END AS prediction
FROM readings
