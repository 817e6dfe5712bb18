WITH peaks AS (
    SELECT
        city1 AS city, date_trunc('week', measured_at)::DATE AS week, street1 AS street,
        vehicle_count AS count_max, measured_at AS peak_at
    FROM readings JOIN segments USING (report_id)
    WHERE measured_at IS NOT NULL AND vehicle_count > 0 AND street1 = street2 AND city1 = city2
    QUALIFY row_number() OVER (PARTITION BY city, week, street ORDER BY count_max DESC, peak_at) = 1
)
SELECT
    city, week,
    (row_number() OVER (PARTITION BY city, week ORDER BY count_max DESC, street))::INT AS rank,
    street, count_max, peak_at
FROM peaks
QUALIFY rank <= 3
