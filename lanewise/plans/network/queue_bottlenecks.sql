WITH jams AS (
    SELECT report_id, slot_start, vehicles, [lat1, lng1] AS src, [lat2, lng2] AS dst
    FROM ({{slot_speeds}}) JOIN ({{roads}}) USING (report_id)
    WHERE speed < 20 AND NOT (lat1 = lat2 AND lng1 = lng2)
),
cells AS (
    SELECT
        report_id, slot_start, vehicles,
        bool_or(
            EXISTS (
                FROM jams o WHERE o.slot_start = j.slot_start AND o.dst = j.src AND o.src <> j.dst
            )
            AND NOT EXISTS (
                FROM jams o WHERE o.slot_start = j.slot_start AND o.src = j.dst AND o.dst <> j.src
            )
        ) AS heads
    FROM jams j
    GROUP BY report_id, slot_start, vehicles
)
SELECT
    report_id, count(*) AS n_jammed, count(*) FILTER (heads) AS n_heading,
    count(DISTINCT slot_start::DATE) FILTER (heads) AS n_days,
    (sum(vehicles) FILTER (heads))::BIGINT AS vehicles
FROM cells
GROUP BY report_id
HAVING n_heading > 0
