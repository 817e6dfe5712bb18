WITH everything AS (
    SELECT *, false AS is_new FROM readings
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM ({{measured_lines}})
),
pairs AS (SELECT * FROM everything JOIN segments USING (report_id))
SELECT scope, name, count(*) AS n, count(*) FILTER (is_new) AS n_new, {{capped_statistics}}
FROM ({{pairs_by_place}})
GROUP BY scope, name
