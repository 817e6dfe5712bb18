WITH points AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start, avg_measured_time, avg_speed
    FROM ({{parsed_messages}})
    WHERE isfinite(avg_measured_time) AND isfinite(avg_speed)
    UNION ALL
    SELECT NULL, avg_measured_time, avg_speed FROM ({{training_lines}})
),
bins AS (
    SELECT
        hour_start, feature,
        floor(5 * sign(value) * ln(1 + abs(value)))::BIGINT AS bin,
        count(*) AS n, n / sum(n) OVER (PARTITION BY hour_start, feature) AS share
    FROM (UNPIVOT points ON avg_measured_time, avg_speed INTO NAME feature VALUE value)
    GROUP BY hour_start, feature, bin
)
SELECT
    live.hour_start, feature, sum(live.n)::BIGINT AS n,
    sum(greatest(live.share - coalesce(trained.share, 0), 0)) AS drift,
    coalesce(sum(live.share) FILTER (trained.n IS NULL), 0) AS share_unseen
FROM bins live LEFT JOIN (FROM bins WHERE hour_start IS NULL) trained USING (feature, bin)
WHERE live.hour_start IS NOT NULL
GROUP BY ALL
