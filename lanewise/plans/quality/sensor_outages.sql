WITH steps AS (
    SELECT
        *,
        lead(measured_at) OVER (PARTITION BY report_id ORDER BY measured_at) AS next_at,
        epoch_us(next_at) - epoch_us(measured_at) AS micros,
        micros > 600 * 1000000 AS is_outage
    FROM (SELECT DISTINCT report_id, measured_at FROM readings)
    WHERE report_id IS NOT NULL AND measured_at IS NOT NULL
)
SELECT
    report_id, min(measured_at) AS first_at, max(measured_at) AS last_at,
    count(*) FILTER (is_outage) AS n_outages,
    coalesce(sum(micros // 1000000) FILTER (is_outage), 0)::BIGINT AS outage_seconds,
    first(measured_at ORDER BY micros DESC, measured_at) FILTER (is_outage) AS longest_from,
    first(next_at ORDER BY micros DESC, measured_at) FILTER (is_outage) AS longest_to
FROM steps
GROUP BY report_id
