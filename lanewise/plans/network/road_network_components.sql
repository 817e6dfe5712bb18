WITH RECURSIVE touching AS ({{touching_segments}}),
reach AS (
    SELECT report_id AS origin, report_id FROM segments
    UNION
    SELECT origin, neighbour_id FROM reach JOIN touching USING (report_id)
)
SELECT origin AS report_id, min(reach.report_id) AS component_id, count(*) AS n_segments
FROM reach
GROUP BY origin
