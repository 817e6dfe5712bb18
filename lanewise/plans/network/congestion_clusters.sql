WITH RECURSIVE cells AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY slot_start, report_id) AS cell
    FROM ({{slot_speeds}})
    WHERE speed < 20
),
links AS MATERIALIZED (
    SELECT a.cell, b.cell AS other
    FROM cells a JOIN cells b USING (report_id)
    WHERE abs(date_diff('minute', a.slot_start, b.slot_start)) = 5
    UNION ALL
    SELECT a.cell, b.cell
    FROM cells a
    JOIN ({{touching_segments}}) touching USING (report_id)
    JOIN cells b ON b.report_id = touching.neighbour_id AND b.slot_start = a.slot_start
),
reach AS (
    SELECT cell AS origin, cell FROM cells
    WHERE cell NOT IN (SELECT cell FROM links WHERE other < cell)
    UNION
    SELECT origin, other FROM reach JOIN links USING (cell)
)
SELECT
    min(slot_start) AS started_at, arg_min(report_id, cell) AS first_report_id,
    max(slot_start) + INTERVAL 5 MINUTE AS ended_at,
    count(*) AS n_cells, count(DISTINCT report_id) AS n_segments, min(speed) AS speed_min
FROM cells JOIN (SELECT cell, min(origin) AS jam FROM reach GROUP BY cell) USING (cell)
GROUP BY jam
