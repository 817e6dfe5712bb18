WITH counted AS (
    SELECT
        report_id, coalesce(r.n, 0) AS n_readings, coalesce(r.ids, 0) AS n_distinct,
        coalesce(s.n, 0) AS n_segment_rows
    FROM (
        SELECT report_id, count(*) AS n, count(DISTINCT reading_id) AS ids FROM readings GROUP BY 1
    ) r
    FULL JOIN (SELECT report_id, count(*) AS n FROM segments GROUP BY 1) s USING (report_id)
)
SELECT
    *,
    n_readings * n_segment_rows AS n_pairs,
    CASE
        WHEN n_segment_rows = 0 THEN 'no_segment'
        WHEN n_readings = 0 THEN 'no_readings'
        WHEN n_segment_rows > 1 THEN 'multiplied'
        ELSE 'ok'
    END AS verdict
FROM counted
