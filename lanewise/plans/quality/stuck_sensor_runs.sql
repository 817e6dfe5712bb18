WITH reports AS (
    SELECT DISTINCT
        device_id, measured_at, {'t': avg_measured_time, 's': avg_speed, 'v': vehicle_count} AS sent
    FROM readings
    WHERE device_id IS NOT NULL AND measured_at IS NOT NULL
),
times AS (
    SELECT
        device_id, measured_at,
        CASE WHEN count(*) = 1 AND bool_and(isfinite(sent.t) AND isfinite(sent.s) AND sent.v > 0)
            THEN first(sent) END AS steady
    FROM reports
    GROUP BY 1, 2
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY device_id ORDER BY measured_at)
            - row_number() OVER (PARTITION BY device_id, steady ORDER BY measured_at) AS run
    FROM times
)
SELECT
    device_id, min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS n,
    steady.t AS avg_measured_time, steady.s AS avg_speed, steady.v AS vehicle_count
FROM runs
WHERE steady IS NOT NULL
GROUP BY device_id, steady, run
HAVING count(*) >= 6
