WITH slots AS ({{slot_speeds}}),
couples AS (SELECT *, unnest([0, 5, 10]) AS lag_minutes FROM ({{feeding_couples}}))
SELECT
    upstream_id, downstream_id, lag_minutes, count(*) AS n,
    CASE
        WHEN min(down.speed) = max(down.speed) OR min(up.speed) = max(up.speed) THEN NULL
        WHEN abs(corr(down.speed, up.speed)) < 1e-9 THEN 0
        ELSE corr(down.speed, up.speed)
    END AS correlation
FROM couples
JOIN slots down ON down.report_id = downstream_id
JOIN slots up
    ON up.report_id = upstream_id AND up.slot_start = down.slot_start + to_minutes(lag_minutes)
GROUP BY 1, 2, 3
HAVING count(*) >= 12
