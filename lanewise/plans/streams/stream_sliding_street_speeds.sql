WITH pairs AS (
    SELECT *, slot_start - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM ({{timed_messages}}) JOIN segments USING (report_id)
    WHERE arrived_at <= measured_at + INTERVAL 30 MINUTE AND street1 = street2 AND city1 = city2
)
SELECT
    window_start, city1 AS city, street1 AS street,
    count(*) AS n, sum(vehicle_count)::BIGINT AS vehicles,
    sum(avg_speed * vehicle_count) / sum(vehicle_count) AS speed_weighted
FROM pairs
GROUP BY ALL
